"""Daily values from the hourly and cycle feeds, and the per-scene daily jobs."""
from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions.days import on_days
from gridcube.functions.geo import wrap_lon
from gridcube.operators import cube, daily, normalize
from gridcube.operators.config import route_variables as routes_of
from gridcube.plans.common import (dataset_variables, datasets, masked_in_scenes, saved_grids,
                                   scenes)
from gridcube.sources.tables import table
from gridcube.sources.workdir import state_dir


def hourly(spark: SparkSession, base: str, days: list[date] | None = None) -> DataFrame:
    """The hourly feed, or the hours that the values of some days are made of and a few more."""
    feed = table(spark, base, "hourly_fields")
    return feed if days is None else feed.where(on_days(F.col("ts"), days, after=1))


def cycles(spark: SparkSession, base: str, days: list[date] | None = None) -> DataFrame:
    """Model cycles, or those that the values of some days are made of and a few more."""
    feed = table(spark, base, "forecast_cycles")
    return feed if days is None else feed.where(on_days(F.col("cycle_ts"), days, before=1))


def standardize_hourly(spark, base):
    """The hourly feed with one clean value per variable, hour and cell."""
    return normalize.standardize_hourly(hourly(spark, base))


def hourly_cleaning_report(spark, base):
    """Rows of the hourly feed read, kept, and dropped as repeats or superseded revisions."""
    return normalize.hourly_cleaning_report(hourly(spark, base))


def complete_days(spark, base):
    """Per hourly variable, window and day: time steps delivered and completeness."""
    return daily.complete_days(hourly(spark, base))


def daily_max(spark, base):
    """Per cell maximum over each complete calendar day of the hourly feed."""
    return daily.daily_max(hourly(spark, base))


def daily_mean(spark, base):
    """Per cell mean over each complete calendar day of the hourly feed."""
    return daily.daily_mean(hourly(spark, base))


def daily_sum(spark, base):
    """Per cell total over each complete hour-ending day of the hourly feed."""
    return daily.daily_sum(hourly(spark, base))


def route_variables(spark, base):
    """How each configured output variable is fed."""
    return routes_of(dataset_variables(spark, base))


def daily_stats(spark, base):
    """Every hourly-routed output variable with its configured statistic."""
    return daily.daily_stats(hourly(spark, base), routes_of(dataset_variables(spark, base)))


# Date of the published state that restate_daily recalculates.
RESTATED_AS_OF = "2024-02-10 00:00:00"


def restate_daily(spark, base):
    """Reanalysis daily values as they stood on a past date, and what changed since."""
    return daily.restated_stats(hourly(spark, base), routes_of(dataset_variables(spark, base)),
                                datasets(spark, base), RESTATED_AS_OF)


def analysis_step(spark, base):
    """The analysis step of each operational cycle."""
    return normalize.analysis_step(cycles(spark, base))


def valid_time(spark, base):
    """Forecast steps on one hourly valid-time axis."""
    return normalize.valid_time(cycles(spark, base))


def wrap_longitude(spark, base):
    """Model fields with longitudes mapped to [-180, 180)."""
    c = cycles(spark, base).select("product", "dataset", "variable", "cycle_ts", "step_h",
                                   "lat", "lon", "value")
    return normalize.wrap_longitude(c)


def analysis_daily_mean(spark, base):
    """Calendar-day means of the 6-hourly analyses."""
    return daily.analysis_daily_mean(cycles(spark, base))


def forecast_daily_mean(spark, base):
    """Means of forecast steps over complete hour-ending days."""
    return daily.forecast_daily_mean(cycles(spark, base))


# Radiation variable of the hourly feed whose daily totals give irradiation.
RADIATION_VARIABLE = "swdn"


def monthly_irradiation(spark, base):
    """Monthly solar irradiation in kWh m-2 from daily radiation totals."""
    rad = hourly(spark, base).where(F.col("variable") == RADIATION_VARIABLE)
    return daily.monthly_irradiation(daily.daily_sum(rad))


def crop_bbox(spark, base):
    """Hourly cells of every scene by centre, on the stored 0..360 longitudes."""
    near = normalize.in_some_scene(hourly(spark, base), scenes(spark, base))
    return (normalize.crop_bbox(normalize.latest_revision(near), scenes(spark, base))
            .select("scene", "variable", "ts", "lat", "lon", "value"))


def mask_nodata(spark, base):
    """Daily grid rows with sentinels and non-finite values made null."""
    return normalize.mask_nodata(table(spark, base, "daily_grids"), datasets(spark, base))


def clip_footprint(spark, base):
    """Daily grid cells of every scene whose area overlaps it."""
    cells = masked_in_scenes(spark, base, cell_size=SATELLITE_CELL)
    return (normalize.clip_footprint(cells, scenes(spark, base))
            .select("scene", "dataset", "version", "variable", "day", "lat", "lon", "value"))


SCENE_COLS = ["scene", "dataset", "version", "variable", "day", "lat", "lon", "value"]


def _version_of(spark, base, dataset):
    return datasets(spark, base).where(F.col("dataset") == dataset).select("dataset", "version")


DAILY_GRID_COLUMNS = {"dataset": "string", "version": "string", "variable": "string",
                      "day": "date", "lat": "double", "lon": "double", "value": "float",
                      "nodata": "double"}


def require_columns(df: DataFrame, expected: dict) -> None:
    """Fail when a delivered table lacks a column or carries it with another type."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wrong = {c: (t, have.get(c)) for c, t in expected.items() if have.get(c) != t}
    if wrong:
        raise ValueError(f"delivered table does not match its schema: {wrong}")


SATELLITE_CELL = 0.05


def absent_days(grids: DataFrame) -> DataFrame:
    """Days inside each variable's delivered span that the source lacks."""
    key = ["dataset", "version", "variable"]
    span = grids.groupBy(*key).agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    every = span.select(*key, F.explode(F.sequence("_a", "_b")).alias("day"))
    return every.join(grids.select(*key, "day"), key + ["day"], "left_anti")


def satellite_datasets(spark, base) -> DataFrame:
    return datasets(spark, base).where(F.col("source") == "http_tiff").select("dataset", "version")


def satellite_fields(spark, base, grids=None, days=None) -> DataFrame:
    """Satellite cells per scene: masked, clipped by footprint, named as outputs.

    With ``grids`` (a saved grid check) cells carry their stored coordinates
    and rejected fields are left out, as in the written cubes.  With ``days``
    only their fields are read.
    """
    rows = table(spark, base, "daily_grids").join(satellite_datasets(spark, base),
                                                  ["dataset", "version"], "left_semi")
    if days is not None:
        rows = rows.where(on_days(F.col("day"), days))
    if grids is not None:
        rows = cube.snap_cells(rows, grids)
    near = normalize.in_some_scene(rows, scenes(spark, base), SATELLITE_CELL)
    outputs = (dataset_variables(spark, base).where(F.col("daily_source").isNotNull())
               .select("dataset", "version", F.col("daily_source").alias("variable"),
                       F.col("variable").alias("_output")))
    named = (normalize.masked_cells(near, datasets(spark, base))
             .join(outputs, ["dataset", "version", "variable"])
             .withColumn("variable", F.col("_output")).drop("_output"))
    return normalize.clip_footprint(named, scenes(spark, base), SATELLITE_CELL).select(*SCENE_COLS)


def scene_daily_satellite(spark, base):
    """Satellite daily fields per scene, checked on delivery.

    The delivered table must match its schema.  Fields off their variable's
    grid, and days that the source lacks, are listed in the job's state folder
    as ``rejected_fields`` and ``missing_days``, anew in each run.
    """
    delivered = table(spark, base, "daily_grids")
    require_columns(delivered, DAILY_GRID_COLUMNS)
    state = state_dir(spark, "satellite", base)
    grids = saved_grids(delivered.join(satellite_datasets(spark, base), ["dataset", "version"], "left_semi"))
    (grids.where(~F.col("aligned")).select("dataset", "version", "variable", "day", "max_shift")
     .write.mode("overwrite").parquet(f"{state}/rejected_fields"))
    absent_days(grids).write.mode("overwrite").parquet(f"{state}/missing_days")
    return satellite_fields(spark, base)


REANALYSIS = ("reanal", "daily-agg")


def scene_daily_reanalysis(spark, base, days=None):
    """Reanalysis daily outputs per scene, from the daily feed or aggregated hourly; optionally of some days."""
    ds, ver = REANALYSIS
    routes = routes_of(dataset_variables(spark, base)).where(
        (F.col("dataset") == ds) & (F.col("version") == ver))
    daily_routes = (routes.where(F.col("route") == "daily")
                    .select("dataset", "version", F.col("source").alias("variable"),
                            F.col("variable").alias("_output")))
    from_daily = (masked_in_scenes(spark, base, ds, ver, days=days)
                  .join(daily_routes, ["dataset", "version", "variable"])
                  .select("dataset", "version", F.col("_output").alias("variable"), "day",
                          "lat", wrap_lon(F.col("lon")).alias("lon"), "value"))
    every = hourly(spark, base, days)
    near = normalize.in_some_scene(every, scenes(spark, base))
    from_hourly = daily.daily_stats(near, routes, every)
    cells = from_daily.unionByName(from_hourly)
    return normalize.crop_bbox(cells, scenes(spark, base)).select(*SCENE_COLS)


def _scene_model_daily(spark, base, dataset, values):
    ds = _version_of(spark, base, dataset)
    cells = values.withColumn("dataset", F.lit(dataset)).join(ds, "dataset")
    return normalize.crop_bbox(cells, scenes(spark, base)).select(*SCENE_COLS)


def scene_daily_analysis(spark, base, days=None):
    """Operational analysis daily means per scene; shared wind files read once."""
    c = cycles(spark, base, days).where(F.col("dataset") == "opsan")
    near = normalize.in_some_scene(c, scenes(spark, base))
    return _scene_model_daily(spark, base, "opsan", daily.analysis_daily_mean(near))


def scene_daily_hindcast(spark, base, days=None):
    """Hindcast daily means per scene over complete hour-ending days."""
    c = cycles(spark, base, days).where(F.col("dataset") == "hindcast")
    near = normalize.in_some_scene(c, scenes(spark, base))
    return _scene_model_daily(spark, base, "hindcast", daily.forecast_daily_mean(near, c))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests.

HOURLY_CLEANING_REPORT_SQL = """
with d as (select distinct variable, ts, lat, lon, value, ingested_at from hourly_fields)
select (select count(*) from hourly_fields) as rows_read,
       (select count(*) from (select distinct variable, ts, lat, lon from hourly_fields)) as rows_kept,
       (select count(*) from hourly_fields) - (select count(*) from d) as repeats_dropped,
       (select count(*) from d)
         - (select count(*) from (select distinct variable, ts, lat, lon from hourly_fields)) as revisions_dropped
"""

_WRAP = "case when lon >= 180 then lon - 360 else lon end"
_CLEAN = "case when not isfinite(v) then null else v end"

STANDARDIZE_HOURLY_SQL = f"""
select variable, ts, lat, lon, {_CLEAN} as value from (
  select variable, ts, lat, {_WRAP} as lon,
         (list(value order by ingested_at desc, value desc nulls last))[1] as v
  from hourly_fields group by variable, ts, lat, {_WRAP})
"""

_STD = f"with std as ({STANDARDIZE_HOURLY_SQL})"

COMPLETE_DAYS_SQL = """
select variable, w as "window", day, cast(count(*) as integer) as n_steps, count(*) = 24 as complete
from (select distinct variable, ts from hourly_fields) t,
     (values ('calendar'), ('hour_ending')) as v(w),
     lateral (select case when w = 'calendar' then cast(ts as date)
                          else cast(ts - interval 1 hour as date) end as day)
group by variable, w, day
"""


def _daily_sql(agg: str, label: str) -> str:
    return _STD + f""",
comp as (select variable, {label.replace('ts', 't.ts')} as day from (select distinct variable, ts from hourly_fields) t
         group by all having count(*) = 24)
select variable, day, lat, lon, {agg} as value
from (select *, {label} as day from std) s semi join comp using (variable, day)
group by variable, day, lat, lon
"""


DAILY_MAX_SQL = _daily_sql("max(value)", "cast(ts as date)")
DAILY_MEAN_SQL = _daily_sql("cast(avg(cast(value as double)) as float)", "cast(ts as date)")
DAILY_SUM_SQL = _daily_sql("cast(sum(cast(value as double)) as float)",
                           "cast(ts - interval 1 hour as date)")

ROUTE_VARIABLES_SQL = """
select dataset, version, variable,
  case when daily_source is not null then 'daily'
       when hourly_source is not null and hourly_statistic in ('max', 'sum', 'mean') then 'hourly'
       else 'skip' end as route,
  case when daily_source is not null then daily_source
       when hourly_source is not null then hourly_source end as source,
  case when daily_source is null and hourly_source is not null then hourly_statistic end as statistic
from (select distinct * from dataset_variables)
"""

DAILY_STATS_SQL = _STD + f""",
routes as (select * from ({ROUTE_VARIABLES_SQL}) where route = 'hourly'),
comp as (select variable, w, day from (
           select variable, 'calendar' as w, cast(ts as date) as day from (select distinct variable, ts from hourly_fields)
           union all
           select variable, 'hour_ending', cast(ts - interval 1 hour as date) from (select distinct variable, ts from hourly_fields))
         group by all having count(*) = 24),
lab as (select r.dataset, r.version, r.variable as output, r.statistic, s.variable, s.lat, s.lon, s.value,
               case when r.statistic = 'sum' then cast(s.ts - interval 1 hour as date) else cast(s.ts as date) end as day,
               case when r.statistic = 'sum' then 'hour_ending' else 'calendar' end as w
        from std s join routes r on s.variable = r.source)
select dataset, version, output as variable, day, lat, lon,
  case any_value(statistic) when 'max' then max(value)
       when 'mean' then cast(avg(cast(value as double)) as float)
       else cast(sum(cast(value as double)) as float) end as value
from lab semi join comp using (variable, w, day)
group by dataset, version, output, statistic, variable, day, lat, lon
"""

_STATS_THEN = DAILY_STATS_SQL.replace(
    "from hourly_fields", f"from (select * from hourly_fields where ingested_at <= timestamptz '{RESTATED_AS_OF}+00') h")

RESTATE_DAILY_SQL = f"""
with t as (select *, true as there from ({_STATS_THEN})), n as (select *, true as there from ({DAILY_STATS_SQL}))
select dataset, version, variable, day, lat, lon, t.value as value_then, n.value as value_now,
  case when t.there is null then 'added' when n.there is null then 'withdrawn'
       when (t.value is null) <> (n.value is null) then 'revised'
       when abs(cast(t.value as double) - n.value) > 1e-6 * greatest(abs(t.value), abs(n.value)) then 'revised'
       else 'same' end as status
from t full join n using (dataset, version, variable, day, lat, lon)
join (select distinct dataset, version, lag_days from datasets) d using (dataset, version)
where day <= cast('{RESTATED_AS_OF[:10]}' as date) - lag_days
"""

ANALYSIS_STEP_SQL = """
select variable, cycle_ts, lat, lon, max(value) as value from forecast_cycles
where product = 'analysis' and step_h = 0 group by all
"""

VALID_TIME_SQL = """
select variable, cycle_ts, step_h, cycle_ts + step_h * interval 1 hour as valid_ts, lat, lon, value
from (select variable, cycle_ts, step_h, lat, lon, max(value) as value from forecast_cycles
      where product = 'forecast' group by all)
"""

WRAP_LONGITUDE_SQL = f"""
select product, dataset, variable, cycle_ts, step_h, lat, {_WRAP} as lon, value from forecast_cycles
"""

ANALYSIS_DAILY_MEAN_SQL = f"""
select variable, cast(cycle_ts as date) as day, lat, {_WRAP} as lon,
       cast(avg(cast(value as double)) as float) as value
from ({ANALYSIS_STEP_SQL}) group by all
"""

FORECAST_DAILY_MEAN_SQL = f"""
with vt as ({VALID_TIME_SQL}),
comp as (select variable, cast(valid_ts - interval 1 hour as date) as day
         from (select distinct variable, valid_ts from vt) group by all having count(*) = 24)
select variable, cast(valid_ts - interval 1 hour as date) as day, lat, {_WRAP} as lon,
       cast(avg(cast(value as double)) as float) as value
from vt semi join comp on vt.variable = comp.variable and cast(vt.valid_ts - interval 1 hour as date) = comp.day
group by all
"""

MONTHLY_IRRADIATION_SQL = "with ds as (" + DAILY_SUM_SQL.replace(
    "from hourly_fields", "from hourly_fields where variable = 'swdn'") + """)
select cast(date_trunc('month', day) as date) as month, lat, lon,
       sum(case when value < 0 then 0 else cast(value as double) end) / 3.6e6 as kwh_m2,
       count(value) as n_days
from ds group by all
"""

CROP_BBOX_SQL = f"""
with h as (
  select variable, ts, lat, lon,
         (list(value order by ingested_at desc, value desc nulls last))[1] as v
  from hourly_fields group by variable, ts, lat, lon)
select s.scene, h.variable, h.ts, h.lat, h.lon, {_CLEAN} as value
from h join scenes s on h.lat between s.south and s.north
  and (case when h.lon >= 180 then h.lon - 360 else h.lon end) between s.west and s.east
"""

MASK_NODATA_SQL = """
select g.dataset, g.version, g.variable, g.day, g.lat, g.lon,
  case when g.value is null or not isfinite(g.value) then null
       when coalesce(d.nodata, g.nodata) is not null
            and g.value = cast(coalesce(d.nodata, g.nodata) as float) then null
       else g.value end as value
from daily_grids g left join (select distinct dataset, version, nodata from datasets) d
  using (dataset, version)
"""

MASKED_CELLS_SQL = f"""
select dataset, version, variable, day, lat, lon, max(value) as value
from ({MASK_NODATA_SQL}) group by all
"""

_FOOTPRINT = """
(s.north - (c.lat - 0.025) > 1e-9 and (c.lat + 0.025) - s.south > 1e-9
 and s.east - (c.lon - 0.025) > 1e-9 and (c.lon + 0.025) - s.west > 1e-9)
"""

CLIP_FOOTPRINT_SQL = f"""
select s.scene, c.dataset, c.version, c.variable, c.day, c.lat, c.lon, c.value
from ({MASKED_CELLS_SQL}) c join scenes s on {_FOOTPRINT}
"""

SCENE_DAILY_SATELLITE_SQL = f"""
select s.scene, c.dataset, c.version, v.variable, c.day, c.lat, c.lon, c.value
from ({MASKED_CELLS_SQL}) c
join (select distinct dataset, version from datasets where source = 'http_tiff') d using (dataset, version)
join (select distinct dataset, version, variable, daily_source from dataset_variables
      where daily_source is not null) v
  on v.dataset = c.dataset and v.version = c.version and v.daily_source = c.variable
join scenes s on {_FOOTPRINT}
"""

_CENTRE = "c.lat between s.south and s.north and c.lon between s.west and s.east"

SCENE_DAILY_REANALYSIS_SQL = "with ds as (" + DAILY_STATS_SQL + f"""),
r as ({ROUTE_VARIABLES_SQL}),
cells as (
  select c.dataset, c.version, r.variable, c.day, c.lat,
         case when c.lon >= 180 then c.lon - 360 else c.lon end as lon, c.value
  from ({MASKED_CELLS_SQL}) c join r
    on r.dataset = c.dataset and r.version = c.version and r.route = 'daily' and r.source = c.variable
  where c.dataset = 'reanal' and c.version = 'daily-agg'
  union all
  select * from ds where dataset = 'reanal' and version = 'daily-agg')
select s.scene, c.dataset, c.version, c.variable, c.day, c.lat, c.lon, c.value
from cells c join scenes s on {_CENTRE}
"""

SCENE_DAILY_ANALYSIS_SQL = "with a as (" + ANALYSIS_DAILY_MEAN_SQL.replace(
    "where product = 'analysis'", "where dataset = 'opsan' and product = 'analysis'") + f""")
select s.scene, d.dataset, d.version, c.variable, c.day, c.lat, c.lon, c.value
from a c cross join (select distinct dataset, version from datasets where dataset = 'opsan') d
join scenes s on {_CENTRE}
"""

SCENE_DAILY_HINDCAST_SQL = "with a as (" + FORECAST_DAILY_MEAN_SQL.replace(
    "where product = 'forecast'", "where dataset = 'hindcast' and product = 'forecast'") + f""")
select s.scene, d.dataset, d.version, c.variable, c.day, c.lat, c.lon, c.value
from a c cross join (select distinct dataset, version from datasets where dataset = 'hindcast') d
join scenes s on {_CENTRE}
"""
