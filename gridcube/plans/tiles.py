"""Tile archive jobs: listing, cutting, padding, overviews and publishing."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions import grid
from gridcube.operators import cube, mosaic, tiles
from gridcube.plans.common import dataset_variables, masked, saved_grids, scenes
from gridcube.plans.cube import SNAPPED_CTE
from gridcube.sources.tables import table
from gridcube.sources.workdir import fresh_dir, save


def inventory(spark, base) -> DataFrame:
    return tiles.archive_inventory(table(spark, base, "tile_objects"))


def archive_keys(spark, base):
    """Dataset, version, variable, day and tile read back from listed object keys."""
    return tiles.archive_keys(table(spark, base, "tile_objects")).select(
        "object_key", "dataset", "version", "variable", "tile_id", "day", "rebuilt")


def archive_inventory(spark, base):
    """Published tiles that exist."""
    return inventory(spark, base)


def tile_coverage(spark, base):
    """Per tiled variable: tiles, dates, span and tiles per date."""
    return tiles.tile_coverage(inventory(spark, base))


def short_tile_dates(spark, base):
    """Dates with fewer published tiles than the variable's best date."""
    return tiles.short_tile_dates(inventory(spark, base))


def merge_empty_tiles(spark, base):
    """Known-empty tiles after the latest attempts."""
    return tiles.merge_empty_tiles(table(spark, base, "empty_markers"), inventory(spark, base))


def audit_tiles(spark, base):
    """Stale, broken and lost tiles of the published archive, day by day."""
    return tiles.audit_tiles(inventory(spark, base), table(spark, base, "empty_markers"))


def parse_tile_id(spark, base):
    """Bounds of every distinct tile id in the empty-tile markers."""
    ids = table(spark, base, "empty_markers").select("tile_id").distinct()
    return ids.select("tile_id", grid.parse_tile_id(F.col("tile_id")).alias("t")).select(
        "tile_id", "t.valid", "t.west", "t.south", "t.east", "t.north")


def tile_at(spark, base):
    """The tile holding each user point."""
    pts = table(spark, base, "query_points")
    return pts.select("point_id", grid.tile_at(F.col("lon"), F.col("lat")).alias("t")).select(
        "point_id", "t.tile_id", "t.west", "t.south", "t.east", "t.north")


def tiles_for_bbox(spark, base):
    """Tiles meeting each scene box."""
    boxes = scenes(spark, base).select("scene", "west", "south", "east", "north")
    return grid.tiles_for_bbox(boxes).select(
        "scene", "tile_id", F.col("tile_west").alias("west"), F.col("tile_south").alias("south"))


def snap_bbox(spark, base):
    """Each scene box grown to tile edges."""
    s = scenes(spark, base)
    return s.select("scene", *grid.snap_bbox(F.col("west"), F.col("south"), F.col("east"),
                                             F.col("north")))


def snapped_cells(spark, base, days=None) -> DataFrame:
    """Masked daily cells of aligned fields on their stored coordinates, optionally of some days."""
    return cube.snap_cells(masked(spark, base, days=days), saved_grids(table(spark, base, "daily_grids"), days))


def cut_tiles(spark, base):
    """Cells and valid cells per field and tile."""
    return tiles.cut_tiles(snapped_cells(spark, base))


def find_empty_tiles(spark, base):
    """Tiles whose every cell is no data."""
    return tiles.find_empty_tiles(tiles.cut_tiles(snapped_cells(spark, base)))


def pad_tiles(spark, base):
    """Non-empty tiles filled to their full lattice."""
    return tiles.pad_tiles(snapped_cells(spark, base)).drop("i", "j")


def overviews(spark, base):
    """Coarser zoom levels of each non-empty tile."""
    return tiles.overviews(snapped_cells(spark, base))


def tile_units(spark, base) -> DataFrame:
    """Units of each delivered daily variable, via the output it feeds."""
    return (dataset_variables(spark, base).where(F.col("daily_source").isNotNull())
            .select("dataset", "version", F.col("daily_source").alias("variable"), "units")
            .dropDuplicates(["dataset", "version", "variable"]))


TILE_SCHEMA = ("tile_id string, units string, height int, width int, lats array<double>, "
               "lons array<double>, pixels array<float>, dataset string, version string, "
               "variable string, day date")


def published_tiles(spark, base, cells: DataFrame) -> DataFrame:
    """Every non-empty tile of the cells, published and read back."""
    out = fresh_dir(spark, "tiles")
    tiles.write_tiles(tiles.tile_rasters(cells, tile_units(spark, base)), out)
    back = spark.read.schema(TILE_SCHEMA).parquet(out)
    return back.select("dataset", "version", "variable", "day", "tile_id", "units", "height",
                       "width", "lats", "lons", "pixels")


def write_tiles(spark, base):
    """Publish every non-empty tile and return the tiles read back."""
    return published_tiles(spark, base, snapped_cells(spark, base))


def tile_mosaic(spark, base):
    """Scene rasters stitched from the published tiles, each checked against the cells it came from."""
    cells = save(snapped_cells(spark, base), "cells")
    return mosaic.tile_mosaics(published_tiles(spark, base, cells), scenes(spark, base), cells)


_KEYS = """
k as (select object_key, size_bytes, last_modified, string_split(object_key, '/') as p
      from tile_objects where ends_with(object_key, '.tif') and len(string_split(object_key, '/')) = 5),
k2 as (select *, p[1] as dataset, p[2] as version, p[3] as variable, p[4] as tile_id,
              string_split(regexp_replace(p[5], '\\.tif$', ''), '_') as parts from k),
k3 as (select *, case when regexp_full_match(parts[len(parts) - 1], '[0-9]{8}')
                      then try_strptime(parts[len(parts) - 1], '%Y%m%d')::date end as day
       from k2 where len(parts) >= 2),
k4 as (select *, dataset || '/' || version || '/' || variable || '/' || tile_id || '/' || dataset || '_'
                 || variable || '_' || strftime(day, '%Y%m%d') || '_' || tile_id || '.tif' as rebuilt
       from k3)"""

ARCHIVE_KEYS_SQL = f"""
with {_KEYS}
select object_key, dataset, version, variable, tile_id, day, rebuilt from k4
"""

ARCHIVE_INVENTORY_SQL = f"""
with {_KEYS}
select dataset, version, variable, day, tile_id, size_bytes, last_modified from k4 where rebuilt = object_key
"""

TILE_COVERAGE_SQL = f"""
with inv as ({ARCHIVE_INVENTORY_SQL}),
pd as (select dataset, version, variable, day, count(*) as n from inv group by all)
select dataset, version, variable, cast(sum(n) as bigint) as n_tiles, count(*) as n_dates,
       min(day) as first_day, max(day) as last_day, min(n) as min_per_date, max(n) as max_per_date
from pd group by all
"""

SHORT_TILE_DATES_SQL = f"""
with inv as ({ARCHIVE_INVENTORY_SQL}),
pd as (select dataset, version, variable, day, count(*) as n_tiles from inv group by all),
m as (select *, max(n_tiles) over (partition by dataset, version, variable) as max_tiles from pd)
select * from m where n_tiles < max_tiles
"""

MERGE_EMPTY_TILES_SQL = f"""
with inv as ({ARCHIVE_INVENTORY_SQL}),
mk as (select dataset, version, variable, day, regexp_replace(tile_id, '^\\s+|\\s+$', '', 'g') as tile_id,
              max(marked_at) as marked_at from empty_markers group by all),
pub as (select dataset, version, variable, day, tile_id, max(last_modified) as pub from inv group by all)
select mk.* from mk left join pub using (dataset, version, variable, day, tile_id)
where pub.pub is null or pub.pub <= mk.marked_at
"""

PARSE_TILE_ID_SQL = """
with t as (select distinct tile_id, coalesce(regexp_full_match(tile_id, '[ns][0-9]{2,3}[ew][0-9]{3}'), false) as v
           from empty_markers),
p as (select *, regexp_extract(tile_id, '^([ns])([0-9]{2,3})([ew])([0-9]{3})$', ['a', 'b', 'c', 'd']) as m from t)
select tile_id, v as valid,
  case when v then (case when m.c = 'w' then -1 else 1 end) * try_cast(m.d as integer) end::double as west,
  case when v then (case when m.a = 's' then -1 else 1 end) * try_cast(m.b as integer) end::double as south,
  case when v then (case when m.c = 'w' then -1 else 1 end) * try_cast(m.d as integer) + 10 end::double as east,
  case when v then (case when m.a = 's' then -1 else 1 end) * try_cast(m.b as integer) + 10 end::double as north
from p
"""

_TID = "(case when {s} < 0 then 's' else 'n' end) || lpad(cast(abs({s}) as varchar), 2, '0') || " \
       "(case when {w} < 0 then 'w' else 'e' end) || lpad(cast(abs({w}) as varchar), 3, '0')"

TILE_AT_SQL = """
with t as (select point_id, cast(floor(lon / 10) * 10 as integer) as w, cast(floor(lat / 10) * 10 as integer) as s
           from query_points)
select point_id, """ + _TID.format(s="s", w="w") + """ as tile_id,
       w::double as west, s::double as south, (w + 10)::double as east, (s + 10)::double as north
from t
"""

TILES_FOR_BBOX_SQL = """
with b as (select scene, cast(floor(west / 10) as integer) as x0, cast(ceil(east / 10) as integer) - 1 as x1,
                  cast(floor(south / 10) as integer) as y0, cast(ceil(north / 10) as integer) - 1 as y1
           from scenes),
t as (select scene, x.x * 10 as w, y.y * 10 as s from b, unnest(range(x0, x1 + 1)) as x(x),
      unnest(range(y0, y1 + 1)) as y(y))
select scene, """ + _TID.format(s="s", w="w") + """ as tile_id, w::double as west, s::double as south from t
"""

SNAP_BBOX_SQL = """
select scene, greatest(-180, floor(west / 10) * 10)::double as west,
       greatest(-90, floor(south / 10) * 10)::double as south,
       least(180, ceil(east / 10) * 10)::double as east, least(90, ceil(north / 10) * 10)::double as north
from scenes
"""

_TILED = f"""
with {SNAPPED_CTE},
tiled as (select *, cast(floor(lon / 10) * 10 as integer) as tw, cast(floor(lat / 10) * 10 as integer) as ts,
                 """ + _TID.format(s="cast(floor(lat / 10) * 10 as integer)", w="cast(floor(lon / 10) * 10 as integer)") + """ as tile_id
          from snapped)"""

CUT_TILES_SQL = _TILED + """
select dataset, version, variable, day, tile_id, count(*) as n_cells, count(value) as n_valid
from tiled group by all
"""

FIND_EMPTY_TILES_SQL = _TILED + """
select dataset, version, variable, day, tile_id from tiled group by all having count(value) = 0
"""

_PADDED = _TILED + """,
ne as (select dataset, version, variable, day, tile_id, tw, ts from tiled group by all having count(value) > 0),
lat as (select ne.*, i.i, round(ts + 0.025 + 0.05 * i.i, 3) as lat from ne, unnest(range(200)) as i(i)),
lattice as (select lat.*, j.j, round(tw + 0.025 + 0.05 * j.j, 3) as lon from lat, unnest(range(200)) as j(j)),
padded as (select l.dataset, l.version, l.variable, l.day, l.tile_id, l.lat, l.lon, l.i, l.j, c.value
           from lattice l left join tiled c on c.dataset = l.dataset and c.version = l.version
             and c.variable = l.variable and c.day = l.day and c.tile_id = l.tile_id
             and abs(c.lat - l.lat) <= 1e-6 and abs(c.lon - l.lon) <= 1e-6)"""

PAD_TILES_SQL = _PADDED + """
select dataset, version, variable, day, tile_id, lat, lon, value from padded
"""

OVERVIEWS_SQL = _PADDED + """
select dataset, version, variable, day, tile_id, f.f as factor, cast((199 - i) // f.f as integer) as by,
       cast(j // f.f as integer) as bx, cast(avg(cast(value as double)) as float) as value
from padded, (values (2), (4), (8)) as f(f) group by all
"""

WRITE_TILES_SQL = _TILED + """,
ne as (select dataset, version, variable, day, tile_id from tiled group by all having count(value) > 0),
u as (select distinct dataset, version, daily_source as variable, units from dataset_variables
      where daily_source is not null),
ax as (select t.dataset, t.version, t.variable, t.day, t.tile_id,
              list_sort(list(distinct t.lat), 'DESC') as lats, list_sort(list(distinct t.lon)) as lons
       from tiled t semi join ne using (dataset, version, variable, day, tile_id) group by all),
px as (select ax.dataset, ax.version, ax.variable, ax.day, ax.tile_id,
              list(c.value order by la.k, lo.k) as pixels
       from ax, unnest(ax.lats) with ordinality as la(v, k), unnest(ax.lons) with ordinality as lo(v, k)
       left join tiled c on c.dataset = ax.dataset and c.version = ax.version and c.variable = ax.variable
         and c.day = ax.day and c.tile_id = ax.tile_id and c.lat = la.v and c.lon = lo.v
       group by all)
select ax.dataset, ax.version, ax.variable, ax.day, ax.tile_id, u.units,
       cast(len(ax.lats) as integer) as height, cast(len(ax.lons) as integer) as width,
       ax.lats, ax.lons, px.pixels
from ax join px using (dataset, version, variable, day, tile_id)
left join u using (dataset, version, variable)
"""

TILE_MOSAIC_SQL = _TILED + """,
ne as (select dataset, version, variable, day, tile_id from tiled group by all having count(value) > 0),
c as (select s.scene, t.dataset, t.version, t.variable, t.day, t.lat, t.lon, t.value
      from tiled t semi join ne using (dataset, version, variable, day, tile_id)
      join scenes s on t.lat between s.south and s.north and t.lon between s.west and s.east),
ax as (select scene, dataset, version, variable, day, list_sort(list(distinct lat), 'DESC') as lats,
              list_sort(list(distinct lon)) as lons from c group by all),
px as (select ax.scene, ax.dataset, ax.version, ax.variable, ax.day, list(c.value order by la.k, lo.k) as pixels
       from ax, unnest(ax.lats) with ordinality as la(v, k), unnest(ax.lons) with ordinality as lo(v, k)
       left join c on c.scene = ax.scene and c.dataset = ax.dataset and c.version = ax.version
         and c.variable = ax.variable and c.day = ax.day and c.lat = la.v and c.lon = lo.v
       group by all)
select ax.scene, ax.dataset, ax.version, ax.variable, ax.day, cast(len(ax.lats) as integer) as height,
       cast(len(ax.lons) as integer) as width, ax.lats, ax.lons, px.pixels, cast(0 as bigint) as n_diff
from ax join px using (scene, dataset, version, variable, day)
"""

AUDIT_TILES_SQL = f"""
with inv as ({ARCHIVE_INVENTORY_SQL}),
mk as (select dataset, version, variable, day, tile_id, max(marked_at) as marked_at
       from (select * replace (regexp_replace(tile_id, '^\\s+|\\s+$', '', 'g') as tile_id) from empty_markers)
       where regexp_full_match(tile_id, '[ns][0-9]{{2,3}}[ew][0-9]{{3}}') group by all),
k as (select dataset, version, variable, day, tile_id from inv union select dataset, version, variable, day, tile_id from mk),
span as (select dataset, version, variable, min(day) as a, max(day) as b from k group by all),
want as (select t.*, cast(d.day as date) as day from (select distinct dataset, version, variable, tile_id from k) t
         join span using (dataset, version, variable), unnest(generate_series(a, b, interval 1 day)) as d(day))
select * from (
  select w.dataset, w.version, w.variable, w.day, w.tile_id,
         case when mk.marked_at >= inv.last_modified then 'stale' when inv.size_bytes = 0 then 'broken'
              when inv.tile_id is null and mk.tile_id is null then 'lost' end as finding
  from want w left join inv using (dataset, version, variable, day, tile_id)
  left join mk using (dataset, version, variable, day, tile_id)) where finding is not null
"""
