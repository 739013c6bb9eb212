"""Cube jobs: alignment, views, series, scene crops and idempotent upserts."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions.joins import join_boxes
from gridcube.operators import blocks, config, cube, normalize
from gridcube.plans.common import (dataset_variables, datasets, masked, masked_in_scenes,
                                   saved_grids, scenes)
from gridcube.plans.daily import MASKED_CELLS_SQL, satellite_fields
from gridcube.sources import cube_store
from gridcube.sources.tables import table
from gridcube.sources.workdir import fingerprint, fresh_dir, save, state_dir

# The satellite rainfall cube that the standard point, area and slice reports read.
RAIN = ("rainsat", "v2.0", "rain")
# The two-variable release shown side by side in the wide view.
RAIN_V3 = ("rainsat", "v3.0", ["rain_gauge", "rain_sat"])
SLICE_DAYS = ("2024-01-10", "2024-01-20")
SCAN_DAYS = ("2024-01-01", "2024-02-29")


def align_grid(spark, base):
    """Every delivered daily field checked against its variable's stored grid."""
    return cube.align_grid(table(spark, base, "daily_grids"))


def _rain_daily(spark, base):
    ds, ver, var = RAIN
    return table(spark, base, "daily_grids").where(
        (F.col("dataset") == ds) & (F.col("version") == ver) & (F.col("variable") == var))


def dense_view(spark, base):
    """Every stored cell for every day of each delivered variable's range."""
    daily = table(spark, base, "daily_grids")
    grids = saved_grids(daily)
    return cube.dense_view(cube.snap_cells(masked(spark, base), grids), grids)


def wide_view(spark, base):
    """The two variables of the third rainfall release side by side."""
    ds, ver, names = RAIN_V3
    daily = table(spark, base, "daily_grids").where(
        (F.col("dataset") == ds) & (F.col("version") == ver) & F.col("variable").isin(*names))
    cells = normalize.masked_cells(daily, datasets(spark, base))
    return cube.wide_view(cube.snap_cells(cells, saved_grids(daily)), names)


def assign_scenes(spark, base):
    """Every daily grid cell paired with each scene holding its centre, longitudes as stored."""
    cells = table(spark, base, "daily_grids").select("dataset", "version", "lat", "lon").distinct()
    inside = F.col("lat").between(F.col("south"), F.col("north")) \
        & F.col("lon").between(F.col("west"), F.col("east"))
    return join_boxes(cells, scenes(spark, base), "lat", "lon", inside).select(
        "dataset", "version", "lat", "lon", "scene")


def point_series(spark, base):
    """Daily rainfall series at the cell nearest each user point."""
    daily = _rain_daily(spark, base)
    grids = saved_grids(daily)
    snapped = cube.snap_cells(normalize.mask_nodata(daily, datasets(spark, base)), grids)
    return cube.point_series(table(spark, base, "query_points"), snapped, grids)


def satellite_blocks(spark, base) -> DataFrame:
    """The satellite scene cubes as blocks, kept between runs and written anew only when their tables change."""
    inputs = [table(spark, base, "daily_grids"), datasets(spark, base), dataset_variables(spark, base), scenes(spark, base)]
    path = f"{state_dir(spark, 'scene_blocks', base)}/{fingerprint(*inputs)}"
    if not cube_store.exists(spark, f"{path}-complete"):
        cells = save(satellite_fields(spark, base, saved_grids(inputs[0])), "scene-fields")
        blocks.write_blocks(blocks.cut_blocks(cells, datasets(spark, base)), path)
        spark.range(1).write.mode("overwrite").parquet(f"{path}-complete")
    return blocks.read_blocks(spark, path)


def chunk_cubes(spark, base):
    """The satellite scene cubes in blocks of a year by 128 by 128 cells."""
    return satellite_blocks(spark, base)


def cube_point_history(spark, base):
    """Daily satellite history at each user point, read from the kept scene cubes."""
    return blocks.point_history(table(spark, base, "query_points"), scenes(spark, base), satellite_blocks(spark, base))


def area_series(spark, base):
    """Daily mean and maximum rainfall over each scene."""
    return cube.area_series(masked_in_scenes(spark, base, *RAIN), scenes(spark, base))


def _scene_cells(spark, base, days):
    cells = masked_in_scenes(spark, base, *RAIN).where(F.col("day").between(*days))
    return normalize.crop_bbox(cells, scenes(spark, base)).select(
        "scene", "day", "lat", "lon", "value")


def slice_cube(spark, base):
    """An inclusive date range of the rainfall cube, cut per scene."""
    return _scene_cells(spark, base, SLICE_DAYS)


def scan_daily(spark, base):
    """Requested days of the rainfall grid that exist, within each scene box."""
    return _scene_cells(spark, base, SCAN_DAYS)


def declared_meta(spark, base) -> DataFrame:
    """Variables a cube already declares: the configured ones with a feed."""
    dv = dataset_variables(spark, base)
    routed = config.route_variables(dv).where(F.col("route") != "skip")
    return dv.join(routed.select("dataset", "version", "variable"),
                   ["dataset", "version", "variable"], "left_semi").select(
        "dataset", "version", "variable", "units")


def add_variables(spark, base):
    """Declare every configured variable (twice, to show idempotence) on the cube metadata."""
    dv = dataset_variables(spark, base).select("dataset", "version", "variable", "units")
    once = config.add_variables(declared_meta(spark, base), dv.unionByName(dv))
    again = config.add_variables(once.drop("added"), dv)
    return (once.join(again.where("added").select("dataset", "version", "variable"),
                      ["dataset", "version", "variable"], "left_anti"))


# Upsert demonstration: January is written first, then a revised delivery of the
# days from 25 January on replaces those fields.
UPSERT_OLD_LAST = "2024-01-31"
UPSERT_NEW_FIRST = "2024-01-25"
CUBE_SCHEMA = ("dataset string, version string, variable string, day date, lat double, "
               "lon double, value float")
SCENE_CUBE_SCHEMA = "scene string, " + CUBE_SCHEMA


def upsert_cube(spark, base):
    """Write old fields, upsert revised ones, and read the cube back."""
    cells = masked(spark, base)
    old = cells.where(F.col("day") <= UPSERT_OLD_LAST)
    new = (cells.where(F.col("day") >= UPSERT_NEW_FIRST)
           .withColumn("value", (F.col("value") + 1).cast("float")))
    meta = dataset_variables(spark, base).select(
        "dataset", "version", F.col("daily_source").alias("variable")).where("variable is not null")
    config.require_declared(new.select("dataset", "version", "variable").distinct(), meta)
    path = fresh_dir(spark, "cube") + "/cube"
    cube_store.upsert_fields(spark, old, path)
    cube_store.upsert_fields(spark, new, path)
    return cube_store.read_cube(spark, path, CUBE_SCHEMA).select(
        "dataset", "version", "variable", "day", "lat", "lon", "value")


# ---------------------------------------------------------------------------

_AXES = """
fa as (select distinct dataset, version, variable, day, 'lat' as axis, lat as coord from daily_grids
       union select distinct dataset, version, variable, day, 'lon', lon from daily_grids),
fan as (select *, row_number() over (partition by dataset, version, variable, day, axis order by coord) - 1 as idx
        from fa),
first as (select dataset, version, variable, min(day) as d0 from daily_grids group by all),
st as (select fan.dataset, fan.version, fan.variable, axis, idx, coord as stored from fan join first
       on fan.dataset = first.dataset and fan.version = first.version and fan.variable = first.variable
       and fan.day = first.d0),
cnt as (select dataset, version, variable, day, count(*) filter (where axis = 'lat') as n_lat,
               count(*) filter (where axis = 'lon') as n_lon from fan group by all),
scnt as (select dataset, version, variable, count(*) filter (where axis = 'lat') as s_lat,
                count(*) filter (where axis = 'lon') as s_lon from st group by all),
cmp as (select fan.dataset, fan.version, fan.variable, fan.day, max(abs(coord - stored)) as shift,
               bool_and(abs(coord - stored) <= 1e-6 + 1e-5 * abs(stored)) as close
        from fan join st using (dataset, version, variable, axis, idx) group by all),
al as (select cnt.dataset, cnt.version, cnt.variable, cnt.day, cast(n_lat as integer) as n_lat,
              cast(n_lon as integer) as n_lon,
              coalesce(n_lat = s_lat and n_lon = s_lon and cmp.close, false) as aligned,
              case when n_lat = s_lat and n_lon = s_lon then cmp.shift end as max_shift
       from cnt join scnt using (dataset, version, variable)
       left join cmp using (dataset, version, variable, day))"""

ALIGN_GRID_SQL = f"with {_AXES}\nselect * from al"

SNAPPED_CTE = f"""{_AXES},
mc as ({MASKED_CELLS_SQL}),
lmap as (select fan.dataset, fan.version, fan.variable, fan.day, fan.coord, st.stored from fan
         join st using (dataset, version, variable, axis, idx) where axis = 'lat'),
omap as (select fan.dataset, fan.version, fan.variable, fan.day, fan.coord, st.stored from fan
         join st using (dataset, version, variable, axis, idx) where axis = 'lon'),
snapped as (select mc.dataset, mc.version, mc.variable, mc.day, lmap.stored as lat, omap.stored as lon, mc.value
            from mc join al using (dataset, version, variable, day)
            join lmap on lmap.dataset = mc.dataset and lmap.version = mc.version and lmap.variable = mc.variable
                     and lmap.day = mc.day and lmap.coord = mc.lat
            join omap on omap.dataset = mc.dataset and omap.version = mc.version and omap.variable = mc.variable
                     and omap.day = mc.day and omap.coord = mc.lon
            where al.aligned)"""

DENSE_VIEW_SQL = f"""
with {SNAPPED_CTE},
span as (select dataset, version, variable, min(day) as d0, max(day) as d1 from daily_grids group by all),
lat as (select dataset, version, variable, stored as lat from st where axis = 'lat'),
lon as (select dataset, version, variable, stored as lon from st where axis = 'lon'),
grid as (select span.dataset, span.version, span.variable, cast(d.day as date) as day
         from span, unnest(generate_series(d0, d1, interval 1 day)) as d(day))
select g.dataset, g.version, g.variable, g.day, lat.lat, lon.lon, s.value
from grid g join lat using (dataset, version, variable) join lon using (dataset, version, variable)
left join snapped s on s.dataset = g.dataset and s.version = g.version and s.variable = g.variable
  and s.day = g.day and s.lat = lat.lat and s.lon = lon.lon
"""

WIDE_VIEW_SQL = f"""
with {SNAPPED_CTE}
select day, lat, lon, max(value) filter (where variable = 'rain_gauge') as rain_gauge,
       max(value) filter (where variable = 'rain_sat') as rain_sat
from snapped where dataset = 'rainsat' and version = 'v3.0' and variable in ('rain_gauge', 'rain_sat')
group by day, lat, lon
"""

ASSIGN_SCENES_SQL = """
select c.dataset, c.version, c.lat, c.lon, s.scene
from (select distinct dataset, version, lat, lon from daily_grids) c
join scenes s on c.lat between s.south and s.north and c.lon between s.west and s.east
"""

POINT_SERIES_SQL = f"""
with {SNAPPED_CTE},
r as (select * from st where dataset = 'rainsat' and version = 'v2.0' and variable = 'rain'),
span as (select min(day) as d0, max(day) as d1 from daily_grids
         where dataset = 'rainsat' and version = 'v2.0' and variable = 'rain'),
near as (select p.point_id,
           (select stored from r where axis = 'lat' order by abs(stored - p.lat), stored desc limit 1) as lat,
           (select stored from r where axis = 'lon' order by abs(stored - p.lon), stored desc limit 1) as lon
         from query_points p)
select n.point_id, cast(d.day as date) as day, n.lat, n.lon, s.value
from near n cross join span, unnest(generate_series(span.d0, span.d1, interval 1 day)) as d(day)
left join snapped s on s.dataset = 'rainsat' and s.version = 'v2.0' and s.variable = 'rain'
  and s.day = cast(d.day as date) and s.lat = n.lat and s.lon = n.lon
"""

_RAIN_SCENE = f"""
select s.scene, c.day, c.lat, c.lon, c.value
from ({MASKED_CELLS_SQL}) c join scenes s on c.lat between s.south and s.north and c.lon between s.west and s.east
where c.dataset = 'rainsat' and c.version = 'v2.0' and c.variable = 'rain'"""

AREA_SERIES_SQL = f"""
select scene, day, count(value) as n_cells, avg(cast(value as double)) as mean_value,
       max(cast(value as double)) as max_value
from ({_RAIN_SCENE}) group by scene, day
"""

SLICE_CUBE_SQL = _RAIN_SCENE + f" and c.day between date '{SLICE_DAYS[0]}' and date '{SLICE_DAYS[1]}'"
SCAN_DAILY_SQL = _RAIN_SCENE + f" and c.day between date '{SCAN_DAYS[0]}' and date '{SCAN_DAYS[1]}'"

UPSERT_CUBE_SQL = f"""
with mc as ({MASKED_CELLS_SQL}),
new as (select dataset, version, variable, day, lat, lon, cast(value + 1 as float) as value
        from mc where day >= date '{UPSERT_NEW_FIRST}'),
old as (select * from mc where day <= date '{UPSERT_OLD_LAST}')
select * from new
union all
select * from old o where not exists (select 1 from new n where n.dataset = o.dataset and n.version = o.version
                                      and n.variable = o.variable and n.day = o.day)
"""

ADD_VARIABLES_SQL = """
with dv as (select distinct dataset, version, variable, units, daily_source, hourly_source, hourly_statistic
            from dataset_variables),
old as (select dataset, version, variable, units from dv
        where daily_source is not null or (hourly_source is not null and hourly_statistic in ('max', 'sum', 'mean')))
select dataset, version, variable, units, false as added from old
union all
select dataset, version, variable, min(units), true from dv
where not exists (select 1 from old where old.dataset = dv.dataset and old.version = dv.version
                  and old.variable = dv.variable)
group by dataset, version, variable
"""

_SATELLITE_CUBE = f"""{SNAPPED_CTE},
cells as (select s.scene, c.dataset, c.version, v.variable, c.day, c.lat, c.lon, c.value
          from snapped c join datasets d on d.dataset = c.dataset and d.version = c.version and d.source = 'http_tiff'
          join (select distinct dataset, version, variable, daily_source from dataset_variables) v
            on v.dataset = c.dataset and v.version = c.version and v.daily_source = c.variable
          join scenes s on s.north - (c.lat - 0.025) > 1e-9 and (c.lat + 0.025) - s.south > 1e-9
            and s.east - (c.lon - 0.025) > 1e-9 and (c.lon + 0.025) - s.west > 1e-9),
la as (select *, row_number() over (partition by scene, dataset, version, variable order by lat desc) - 1 as y
       from (select distinct scene, dataset, version, variable, lat from cells)),
lo as (select *, row_number() over (partition by scene, dataset, version, variable order by lon) - 1 as x
       from (select distinct scene, dataset, version, variable, lon from cells))"""

CHUNK_CUBES_SQL = f"""
with {_SATELLITE_CUBE},
b as (select c.*, cast(date_diff('day', d.start_date, c.day) // 365 as integer) as block_t,
             cast(y // 128 as integer) as block_y, cast(x // 128 as integer) as block_x
      from cells c join la using (scene, dataset, version, variable, lat) join lo using (scene, dataset, version, variable, lon)
      join datasets d on d.dataset = c.dataset and d.version = c.version),
k as (select scene, dataset, version, variable, block_t, block_y, block_x, min(day) as first_day, max(day) as last_day
      from b group by all)
select k.scene, k.dataset, k.version, k.variable, k.block_t, k.block_y, k.block_x, k.first_day,
       cast(date_diff('day', k.first_day, k.last_day) + 1 as integer) as n_days,
       list_sort(list(distinct la.lat), 'DESC') as lats, list_sort(list(distinct lo.lon)) as lons,
       list(b.value order by t.day, la.lat desc, lo.lon) as values
from k cross join lateral (select cast(g as date) as day from unnest(generate_series(k.first_day, k.last_day, interval 1 day)) as s(g)) t
join la on la.scene = k.scene and la.dataset = k.dataset and la.version = k.version and la.variable = k.variable and la.y // 128 = k.block_y
join lo on lo.scene = k.scene and lo.dataset = k.dataset and lo.version = k.version and lo.variable = k.variable and lo.x // 128 = k.block_x
left join b on b.scene = k.scene and b.dataset = k.dataset and b.version = k.version and b.variable = k.variable
  and b.day = t.day and b.lat = la.lat and b.lon = lo.lon
group by all
"""

CUBE_POINT_HISTORY_SQL = f"""
with {_SATELLITE_CUBE},
p as (select q.point_id, q.lat as plat, q.lon as plon, s.scene from query_points q
      join scenes s on q.lat between s.south and s.north and q.lon between s.west and s.east),
near as (select a.point_id, a.scene, a.dataset, a.version, a.variable, a.lat, o.lon
         from (select p.point_id, la.*, row_number() over (partition by p.point_id, la.scene, dataset, version, variable
                 order by abs(lat - plat), lat desc) as n from p join la using (scene)) a
         join (select p.point_id, lo.*, row_number() over (partition by p.point_id, lo.scene, dataset, version, variable
                 order by abs(lon - plon), lon desc) as n from p join lo using (scene)) o
           on a.n = 1 and o.n = 1 and a.point_id = o.point_id and a.scene = o.scene and a.dataset = o.dataset
          and a.version = o.version and a.variable = o.variable),
span as (select scene, dataset, version, variable, min(day) as a, max(day) as b from cells group by all)
select n.point_id, n.scene, n.dataset, n.version, n.variable, cast(d.day as date) as day, n.lat, n.lon, c.value
from near n join span using (scene, dataset, version, variable), unnest(generate_series(a, b, interval 1 day)) as d(day)
left join cells c on c.scene = n.scene and c.dataset = n.dataset and c.version = n.version and c.variable = n.variable
  and c.day = cast(d.day as date) and c.lat = n.lat and c.lon = n.lon
"""
