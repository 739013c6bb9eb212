"""Fixed-grid map tiles: cutting, empty tiles, padding, overviews, publishing.

Each delivered cell goes to exactly one tile, the one holding its centre, so
tiles are disjoint.  A tile whose every cell is no data is never published; it
is recorded as known empty instead.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcube.functions.days import days_between
from gridcube.functions.grid import TILE_SIZE, parse_tile_id, tile_at
from gridcube.functions.lattice import dense_lattice
from gridcube.operators.backlog import normalized_markers
from gridcube.sources.cube_store import merge_into

TILE_KEY = ["dataset", "version", "variable", "day", "tile_id"]

# Published object key layout:
# {dataset}/{version}/{variable}/{tile}/{dataset}_{variable}_{yyyyMMdd}_{tile}.tif
KEY_DATE_FORMAT = "yyyyMMdd"


def object_key() -> F.Column:
    """The object key of a tile row (dataset, version, variable, day, tile_id)."""
    name = F.concat_ws("_", "dataset", "variable", F.date_format("day", KEY_DATE_FORMAT), "tile_id")
    return F.concat(F.concat_ws("/", "dataset", "version", "variable", "tile_id", name),
                    F.lit(".tif"))


def archive_keys(objects: DataFrame) -> DataFrame:
    """Read dataset, version, variable, day and tile back from listed object keys.

    Only ``.tif`` keys with five path parts are read.  The date is the
    second-last ``_`` field of the file name, since variable names may contain
    ``_``; an invalid date reads as null.  ``rebuilt`` is the key written for
    those values, equal to the listed key for every genuine tile.
    """
    parts = F.split("object_key", "/")
    candidates = objects.where(F.col("object_key").endswith(".tif") & (F.size(parts) == 5))
    stem = F.regexp_replace(F.element_at(parts, 5), r"\.tif\z", "")
    day_text = F.split_part(stem, F.lit("_"), F.lit(-2))
    day = F.when(day_text.rlike(r"^[0-9]{8}\z"),
                 F.try_to_timestamp(day_text, F.lit(KEY_DATE_FORMAT)).cast("date"))
    out = candidates.select(
        "object_key",
        F.element_at(parts, 1).alias("dataset"), F.element_at(parts, 2).alias("version"),
        F.element_at(parts, 3).alias("variable"), F.element_at(parts, 4).alias("tile_id"),
        day.alias("day"), "size_bytes", "last_modified")
    return out.withColumn("rebuilt", object_key())


def archive_inventory(objects: DataFrame) -> DataFrame:
    """Published tiles that exist, ignoring partial uploads and stray objects."""
    keys = archive_keys(objects)
    return (keys.where((F.col("rebuilt") == F.col("object_key")) & F.col("day").isNotNull())
            .select("dataset", "version", "variable", "day", "tile_id", "size_bytes",
                    "last_modified"))


def tile_coverage(inventory: DataFrame) -> DataFrame:
    """Per tiled variable: tiles, dates, span, fewest and most tiles on a date."""
    k = ["dataset", "version", "variable"]
    per_day = inventory.groupBy(*k, "day").agg(F.count(F.lit(1)).alias("_n"))
    return (per_day.groupBy(*k)
            .agg(F.sum("_n").cast("bigint").alias("n_tiles"), F.count(F.lit(1)).alias("n_dates"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.min("_n").alias("min_per_date"), F.max("_n").alias("max_per_date")))


def short_tile_dates(inventory: DataFrame) -> DataFrame:
    """Dates with fewer tiles than the variable's best date (dates with none unseen)."""
    k = ["dataset", "version", "variable"]
    per_day = inventory.groupBy(*k, "day").agg(F.count(F.lit(1)).alias("n_tiles"))
    best = per_day.withColumn("max_tiles", F.max("n_tiles").over(Window.partitionBy(*k)))
    return best.where(F.col("n_tiles") < F.col("max_tiles"))


def with_tile(cells: DataFrame, size: int = TILE_SIZE) -> DataFrame:
    """Cells with the id and bounds of the tile holding their centre."""
    t = tile_at(F.col("lon"), F.col("lat"), size)
    return cells.withColumn("_t", t).select(
        "*", F.col("_t.tile_id").alias("tile_id"), F.col("_t.west").alias("tile_west"),
        F.col("_t.south").alias("tile_south")).drop("_t")


def cut_tiles(snapped: DataFrame, size: int = TILE_SIZE) -> DataFrame:
    """Cells and valid cells per (field, tile); tiles outside the data never appear."""
    return (with_tile(snapped, size).groupBy(*TILE_KEY)
            .agg(F.count(F.lit(1)).alias("n_cells"), F.count("value").alias("n_valid")))


def find_empty_tiles(cut: DataFrame) -> DataFrame:
    """Tiles whose every cell is no data."""
    return cut.where(F.col("n_valid") == 0).select(*TILE_KEY)


def _lattice_index(coord, edge, cell_size):
    return F.round((coord - edge - cell_size / 2) / cell_size).cast("int")


def _lattice_coord(edge, idx, cell_size):
    return F.round(edge + cell_size / 2 + cell_size * idx, 3)


def lattice_cells(snapped: DataFrame, size: int = TILE_SIZE, cell_size: float = 0.05) -> DataFrame:
    """Cells placed on their tile's lattice, one row per (field, tile, i, j).

    ``i`` counts rows from the south edge and ``j`` columns from the west; a
    cell is placed when it lies within 1e-6 of a lattice point.  Rows are
    hash-partitioned by tile, so the per-tile steps that follow need no other
    shuffle.  ``_valid`` tells whether the tile holds any valid cell at all.
    """
    tiled = with_tile(snapped, size).repartition(*TILE_KEY)
    i = _lattice_index(F.col("lat"), F.col("tile_south"), cell_size)
    j = _lattice_index(F.col("lon"), F.col("tile_west"), cell_size)
    placed = (F.abs(_lattice_coord(F.col("tile_south"), i, cell_size) - F.col("lat")) <= 1e-6) \
        & (F.abs(_lattice_coord(F.col("tile_west"), j, cell_size) - F.col("lon")) <= 1e-6)
    return (tiled.withColumn("_placed", placed).withColumn("i", i).withColumn("j", j)
            .withColumn("_valid", F.max(F.col("value").isNotNull()).over(
                Window.partitionBy(*TILE_KEY))))


def pad_tiles(snapped: DataFrame, size: int = TILE_SIZE, cell_size: float = 0.05) -> DataFrame:
    """Non-empty tiles filled to their full cell lattice, null where nothing was delivered.

    The lattice of a tile has ``size / cell_size`` cells per side (200 at 10
    degrees and 0.05 degrees).  Each tile's placed cells, bounded by its
    lattice, are sorted by lattice index and expanded into the dense lattice
    where the tile lives: the lattice is never shuffled, joined or grouped.
    Cells off the lattice have no place in it, but their tile is listed all the same.
    Adds lattice indices ``i`` (south to north) and ``j`` (west to east).
    """
    n = int(round(size / cell_size))
    cells = lattice_cells(snapped, size, cell_size).where("_valid")
    per_cell = (cells.groupBy(*TILE_KEY, "tile_west", "tile_south", "i", "j", "_placed")
                .agg(F.max("value").alias("value")))
    per_tile = (per_cell.groupBy(*TILE_KEY, "tile_west", "tile_south")
                .agg(F.array_sort(F.collect_list(F.when(F.col("_placed"), F.struct(
                    (F.col("i") * n + F.col("j")).alias("k"), F.col("value"))))).alias("_c")))
    exploded = per_tile.select(*TILE_KEY, "tile_west", "tile_south",
                               F.posexplode(dense_lattice(F.col("_c"), n * n)).alias("_k", "value"))
    i = (F.col("_k") / n).cast("int")
    j = (F.col("_k") % n).cast("int")
    return exploded.select(*TILE_KEY, _lattice_coord(F.col("tile_south"), i, cell_size).alias("lat"),
                           _lattice_coord(F.col("tile_west"), j, cell_size).alias("lon"),
                           i.alias("i"), j.alias("j"), "value")


def overviews(snapped: DataFrame, factors=(2, 4, 8), size: int = TILE_SIZE,
              cell_size: float = 0.05) -> DataFrame:
    """Coarser zoom levels of each non-empty tile by block means that ignore no data.

    Row ``y = n - 1 - i`` counts from the north edge, column ``x = j`` from
    the west.  Each cell adds to its block of every level in a single grouping,
    where its tile lives; the blocks of a level are then laid out on its own
    lattice, so that none is shuffled or joined.
    """
    n = int(round(size / cell_size))
    cells = (lattice_cells(snapped, size, cell_size).where("_valid")
             .groupBy(*TILE_KEY, "i", "j", "_placed").agg(F.max("value").cast("double").alias("value")))

    def block(factor):
        return F.struct(F.lit(factor).alias("factor"), F.floor((n - 1 - F.col("i")) / factor).cast("int").alias("by"),
                        F.floor(F.col("j") / factor).cast("int").alias("bx"))

    means = (cells.select(*TILE_KEY, "_placed", "value", F.explode(F.array(*map(block, factors))).alias("_b"))
             .groupBy(*TILE_KEY, "_placed", "_b").agg(F.avg("value").cast("float").alias("value"))
             .select(*TILE_KEY, "_placed", "_b.*", "value"))
    side = F.floor(F.lit(n) / F.col("factor")).cast("int")
    # a cell off the lattice belongs to no block, but its tile is listed all the same
    held = F.when(F.col("_placed"), F.struct((F.col("by") * side + F.col("bx")).alias("k"), "value"))
    levels = means.groupBy(*TILE_KEY, "factor").agg(F.array_sort(F.collect_list(held)).alias("_c"))
    blocks = levels.select(*TILE_KEY, "factor", F.posexplode(dense_lattice(F.col("_c"), side * side)).alias("_k", "value"))
    return blocks.select(*TILE_KEY, "factor", F.floor(F.col("_k") / side).cast("int").alias("by"),
                         (F.col("_k") % side).alias("bx"), "value")


def tile_rasters(snapped: DataFrame, units: DataFrame, size: int = TILE_SIZE) -> DataFrame:
    """One raster row per non-empty tile: axes, shape and row-major pixels.

    ``lats`` run north to south, ``lons`` west to east, over the coordinates
    delivered in the tile; ``pixels`` is ``height * width`` values, null where
    no cell was delivered.  A tile is bounded by its lattice, so gathering its
    cells into one row is bounded too.
    """
    tile = Window.partitionBy(*TILE_KEY)
    cells = (with_tile(snapped, size)
             .withColumn("_row", F.dense_rank().over(tile.orderBy(F.desc("lat"))) - 1)
             .withColumn("_col", F.dense_rank().over(tile.orderBy("lon")) - 1)
             .withColumn("_width", F.max("_col").over(tile) + 1))
    cell = F.struct((F.col("_row") * F.col("_width") + F.col("_col")).alias("k"), F.col("value"))
    per_tile = (cells.groupBy(*TILE_KEY)
                .agg(F.array_sort(F.collect_list(cell)).alias("_c"), F.count("value").alias("_valid"),
                     F.sort_array(F.collect_set("lat"), asc=False).alias("lats"),
                     F.sort_array(F.collect_set("lon")).alias("lons"))
                .where(F.col("_valid") > 0))
    height, width = F.size("lats").cast("int"), F.size("lons").cast("int")
    rasters = per_tile.select(*TILE_KEY, "lats", "lons", height.alias("height"), width.alias("width"),
                              dense_lattice(F.col("_c"), height * width).alias("pixels"))
    return (rasters.join(units, ["dataset", "version", "variable"], "left")
            .select(*TILE_KEY, "units", "height", "width", "lats", "lons", "pixels"))


def write_tiles(rasters: DataFrame, path: str) -> None:
    """Publish rasters partitioned by dataset, version, variable and day.

    A tile written again replaces its old raster and other tiles of the same
    day stay, so reruns never duplicate tiles.
    """
    merge_into(rasters.sparkSession, rasters, path, ["dataset", "version", "variable", "day"],
               TILE_KEY, ["dataset", "version", "variable", "day", "tile_id"])


def stored_inventory(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per variable: stored tiles, the days they cover, and the scenes with a ledger entry.

    Only names and days of the ``stored`` tiles are read, not their rasters.
    """
    key = ["dataset", "version", "variable"]
    per_day = stored.groupBy(*key, "day").agg(F.count_distinct("tile_id").alias("_n"))
    held = per_day.groupBy(*key).agg(F.sum("_n").alias("n_tiles"), F.count(F.lit(1)).alias("n_days"),
                                     F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    scenes = ledger.groupBy(*key).agg(F.sort_array(F.collect_set("scene")).alias("scenes"))
    return held.join(scenes, key, "full").select(
        *key, F.coalesce("n_tiles", F.lit(0)).cast("bigint").alias("n_tiles"), F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
        "first_day", "last_day", F.coalesce("scenes", F.array().cast("array<string>")).alias("scenes"))


def merge_empty_tiles(markers: DataFrame, inventory: DataFrame) -> DataFrame:
    """Known-empty tiles after the latest attempts.

    Markers are merged per tile, keeping the latest ``marked_at``; a tile
    published later than its latest marker is no longer empty.
    """
    latest = (normalized_markers(markers).groupBy(*TILE_KEY)
              .agg(F.max("marked_at").alias("marked_at")))
    published = inventory.groupBy(*TILE_KEY).agg(F.max("last_modified").alias("_pub"))
    return (latest.join(published, TILE_KEY, "left")
            .where(F.col("_pub").isNull() | (F.col("_pub") <= F.col("marked_at")))
            .select(*TILE_KEY, "marked_at"))


def audit_tiles(inventory: DataFrame, markers: DataFrame) -> DataFrame:
    """Tiles of the published archive that contradict its empty markers, or are gone.

    A tile is expected on every day from the variable's first to its last known
    one, once it was ever published or marked.  ``stale``: published, but marked
    empty at or after its upload.  ``broken``: published without a byte.
    ``lost``: neither published nor marked; only such days are generated, from
    the gaps between a tile's known days.  Markers with a malformed id are ignored.
    """
    product = ["dataset", "version", "variable"]
    marked = (normalized_markers(markers).where(parse_tile_id(F.col("tile_id"))["valid"])
              .select(*TILE_KEY, "marked_at", F.lit(None).cast("timestamp").alias("last_modified"), F.lit(None).cast("bigint").alias("size_bytes")))
    listed = inventory.select(*TILE_KEY, F.lit(None).cast("timestamp").alias("marked_at"), "last_modified", F.col("size_bytes").cast("bigint"))
    known = (listed.unionByName(marked).groupBy(*TILE_KEY)
             .agg(F.max("marked_at").alias("marked_at"), F.max("last_modified").alias("last_modified"), F.max("size_bytes").alias("size_bytes")))
    finding = F.when(F.col("marked_at") >= F.col("last_modified"), "stale").when(F.col("size_bytes") == 0, "broken")
    wrong = known.select(*TILE_KEY, finding.alias("finding")).where(F.col("finding").isNotNull())

    span = known.groupBy(*product).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    tile = Window.partitionBy(*product, "tile_id").orderBy("day")
    days = known.join(span, product).select(*TILE_KEY, "_first", "_last", F.lag("day").over(tile).alias("_before"), F.lead("day").over(tile).alias("_next"))
    opening = F.when(F.col("_before").isNull(), days_between(F.col("_first"), F.date_sub("day", 1)))
    after = days_between(F.date_add("day", 1), F.coalesce(F.date_sub("_next", 1), F.col("_last")))
    nothing = F.array().cast("array<date>")
    gaps = F.concat(F.coalesce(opening, nothing), F.coalesce(after, nothing))
    lost = days.select(*product, F.explode(gaps).alias("day"), "tile_id", F.lit("lost").alias("finding"))
    return wrong.unionByName(lost)
