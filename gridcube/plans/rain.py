"""Rainfall jobs over every satellite product and release."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import cube, daily, normalize, rain
from gridcube.operators.config import route_variables
from gridcube.plans.common import daily_grids, dataset_variables, datasets, masked, saved_grids
from gridcube.plans.cube import SNAPPED_CTE
from gridcube.plans.daily import DAILY_STATS_SQL, MASKED_CELLS_SQL, REANALYSIS
from gridcube.sources.tables import table

SATELLITE = "rainsat"
#: Reanalysis output with daily rain, delivered in metres.
REANALYSIS_RAIN, MM_PER_M = "rain_sum", 1000


def rain_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rain extremes of every cell and satellite product."""
    delivered = daily_grids(spark, base, SATELLITE)
    cells = normalize.masked_cells(delivered, datasets(spark, base))
    return rain.monthly_extremes(cube.snap_cells(cells, saved_grids(delivered)))


def trigger_events(spark: SparkSession, base: str) -> DataFrame:
    """Drought triggers at every user point, for each rain product and release."""
    delivered = daily_grids(spark, base, SATELLITE)
    grids = saved_grids(delivered)
    snapped = cube.snap_cells(normalize.mask_nodata(delivered, datasets(spark, base)), grids)
    return rain.drought_triggers(cube.point_values(table(spark, base, "query_points"), snapped, grids))


def compare_rain(spark: SparkSession, base: str) -> DataFrame:
    """Reanalysis rain checked against each satellite product, cell by cell."""
    dataset, version = REANALYSIS
    routes = route_variables(dataset_variables(spark, base)).where(
        (F.col("dataset") == dataset) & (F.col("version") == version) & (F.col("variable") == REANALYSIS_RAIN))
    reanalysis = daily.daily_stats(table(spark, base, "hourly_fields"), routes)
    in_mm = reanalysis.withColumn("value", F.col("value").cast("double") * MM_PER_M)
    return rain.compare_products(masked(spark, base, SATELLITE), in_mm)


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests.

RAIN_EXTREMES_SQL = f"""
with {SNAPPED_CTE},
v as (select version, variable, lat, lon, day, value, cast(date_trunc('month', day) as date) as month
      from snapped where dataset = 'rainsat' and value is not null),
f as (select *, sum(cast(value as double)) over w as s5, count(*) over w as n5 from v
      window w as (partition by version, variable, lat, lon order by day range between interval 4 days preceding and current row)),
i as (select version, variable, month, lat, lon,
             day - cast(row_number() over (partition by version, variable, month, lat, lon order by day) as integer) as island
      from v where value < 1),
dry as (select version, variable, month, lat, lon, max(n) as n
        from (select version, variable, month, lat, lon, island, count(*) as n from i group by all) group by all)
select f.version, f.variable, f.month, f.lat, f.lon, sum(cast(value as double)) as total_mm,
       cast(count(*) filter (where value >= 1) as integer) as wet_days,
       cast(count(*) filter (where value >= 10) as integer) as heavy_days,
       max(value) as max_1day_mm, max(case when n5 = 5 then s5 end) as max_5day_mm,
       cast(coalesce(any_value(dry.n), 0) as integer) as longest_dry
from f left join dry using (version, variable, month, lat, lon)
group by f.version, f.variable, f.month, f.lat, f.lon
"""

TRIGGER_EVENTS_SQL = f"""
with {SNAPPED_CTE},
near as (
  select p.point_id, a.version, a.variable, a.axis, a.stored,
         row_number() over (partition by p.point_id, a.version, a.variable, a.axis
                            order by abs(a.stored - case when axis = 'lat' then p.lat else p.lon end), a.stored desc) as k
  from query_points p cross join st a where a.dataset = 'rainsat'),
cell as (select a.point_id, a.version, a.variable, a.stored as lat, o.stored as lon
         from near a join near o using (point_id, version, variable)
         where a.axis = 'lat' and o.axis = 'lon' and a.k = 1 and o.k = 1),
v as (select cell.version, cell.variable, cell.point_id, s.day, s.value
      from cell join snapped s on s.dataset = 'rainsat' and s.version = cell.version and s.variable = cell.variable
        and s.lat = cell.lat and s.lon = cell.lon where s.value is not null),
t as (select *, sum(cast(value as double)) over w as total, count(*) over w as n from v
      window w as (partition by version, variable, point_id order by day range between interval 9 days preceding and current row)),
d as (select *, day - cast(row_number() over (partition by version, variable, point_id order by day) as integer) as island
      from t where n = 10 and total < 10)
select version, variable, point_id, min(day) as start_day, max(day) as end_day,
       cast(count(*) as integer) as n_days, min(total) as lowest_mm
from d group by version, variable, point_id, island
"""

COMPARE_RAIN_SQL = f"""
with sat as (select version, variable, day, floor((lat + 0.125) * 4) as y, floor((lon + 0.125) * 4) as x,
                    avg(cast(value as double)) as s
             from ({MASKED_CELLS_SQL}) where dataset = 'rainsat' and value is not null group by all),
re as (select day, lat, lon, lat * 4 as y, lon * 4 as x, cast(value as double) * 1000 as r from ({DAILY_STATS_SQL})
       where dataset = 'reanal' and version = 'daily-agg' and variable = 'rain_sum' and value is not null)
select version, variable, lat, lon, count(*) as n_days, avg(s) as satellite_mm, avg(r) as reanalysis_mm,
       avg(r - s) as bias_mm, sqrt(avg((r - s) * (r - s))) as rmse_mm,
       case when count(distinct s) > 1 and count(distinct r) > 1 then corr(s, r) end as correlation
from sat join re using (day, y, x) group by version, variable, lat, lon
"""
