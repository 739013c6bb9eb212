"""Cubes stored in blocks of time and space, so that a long series at one point is a few reads.

A block holds a year of days by a square of cells as one dense array.  Blocks
are numbered from the dataset's first day and from the north-west corner of the
cube's own axes, and each lies in a folder of its own: a reader who names a
scene, a variable and a block opens only its files.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions.axes import nearest_place
from gridcube.functions.days import days_between
from gridcube.functions.joins import join_boxes
from gridcube.functions.lattice import dense_lattice

BLOCK_DAYS, BLOCK_CELLS = 365, 128
SERIES = ["scene", "dataset", "version", "variable"]
BLOCK_KEY = [*SERIES, "block_t", "block_y", "block_x"]
BLOCK = ("first_day date, n_days int, lats array<double>, lons array<double>, values array<float>, "
         "scene string, dataset string, version string, variable string, block_t int, block_y int, block_x int")


def _axes(cells: DataFrame) -> DataFrame:
    """Per series: the latitudes north to south and the longitudes west to east."""
    lats = cells.select(*SERIES, "lat").distinct().groupBy(*SERIES).agg(
        F.sort_array(F.collect_list("lat"), asc=False).alias("_lats"))
    lons = cells.select(*SERIES, "lon").distinct().groupBy(*SERIES).agg(
        F.sort_array(F.collect_list("lon")).alias("_lons"))
    return lats.join(lons, SERIES)


def _part(axis: str, block: str) -> Column:
    return F.slice(axis, F.col(block) * BLOCK_CELLS + 1, F.lit(BLOCK_CELLS))


def cut_blocks(cells: DataFrame, starts: DataFrame) -> DataFrame:
    """The blocks of scene cubes, dense, null where the cube has no row or no value.

    ``cells`` has one row per scene, series, day and cell; ``starts`` gives the
    ``start_date`` of each dataset and version.  A block runs from its first to
    its last day with a row.  Cells are gathered into one plane per day and
    block, then planes into blocks, so a task holds a single block at most.
    """
    axes = _axes(cells)
    numbers = {axis: axes.select(*SERIES, F.posexplode(f"_{axis}s").alias(f"_{axis}_no", axis)) for axis in ("lat", "lon")}
    since = F.date_diff("day", "start_date")
    placed = (cells.join(numbers["lat"], SERIES + ["lat"]).join(numbers["lon"], SERIES + ["lon"])
              .join(starts.select("dataset", "version", "start_date"), ["dataset", "version"])
              .withColumns({"block_t": F.floor(since / BLOCK_DAYS).cast("int"),
                            "block_y": F.floor(F.col("_lat_no") / BLOCK_CELLS).cast("int"),
                            "block_x": F.floor(F.col("_lon_no") / BLOCK_CELLS).cast("int")}))
    place = F.col("_lat_no") % BLOCK_CELLS * BLOCK_CELLS + F.col("_lon_no") % BLOCK_CELLS
    planes = (placed.groupBy(*BLOCK_KEY, "day")
              .agg(F.array_sort(F.collect_list(F.struct(place.alias("k"), "value"))).alias("_cells"))
              .join(axes, SERIES).withColumn("lats", _part("_lats", "block_y")).withColumn("lons", _part("_lons", "block_x")))
    width, size = F.size("lons"), F.size("lats") * F.size("lons")
    # places are numbered in full rows of a block; blocks at the edge are narrower
    own = F.transform("_cells", lambda c: F.struct(
        (F.floor(c["k"] / BLOCK_CELLS) * width + c["k"] % BLOCK_CELLS).cast("int").alias("k"), c["value"].alias("value")))
    planes = planes.withColumn("_cells", own).select(
        *BLOCK_KEY, "day", "lats", "lons", dense_lattice(F.col("_cells"), size).alias("_plane"))
    blocks = (planes.groupBy(*BLOCK_KEY)
              .agg(F.array_sort(F.collect_list(F.struct("day", "_plane"))).alias("_planes"), F.min("day").alias("first_day"),
                   F.max("day").alias("_last"), F.first("lats").alias("lats"), F.first("lons").alias("lons")))

    def with_gap(plane, i):
        before = F.coalesce(F.get("_planes", i - 1)["day"], F.date_sub("first_day", 1))
        gap = (F.date_diff(plane["day"], before) - 1) * size
        return F.concat(F.array_repeat(F.lit(None).cast("float"), gap), plane["_plane"])

    return blocks.select(
        *BLOCK_KEY, "first_day", (F.date_diff("_last", "first_day") + 1).alias("n_days"), "lats", "lons",
        F.flatten(F.transform("_planes", with_gap)).alias("values"))


def write_blocks(blocks: DataFrame, path: str) -> None:
    """Write each block to a folder of its own, replacing what it held."""
    (blocks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*BLOCK_KEY).parquet(path))


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks; filters on the block key leave other blocks unopened."""
    return spark.read.schema(BLOCK).parquet(path).select(
        *BLOCK_KEY, "first_day", "n_days", "lats", "lons", "values")


def _values_at(y: Column, x: Column) -> Column:
    """Day and value of each day of a block at one of its cells, numbered from 0."""
    size = F.size("lats") * F.size("lons")
    return F.transform(F.sequence(F.lit(0), F.col("n_days") - 1), lambda d: F.struct(
        F.date_add("first_day", d).alias("day"), F.get("values", d * size + y * F.size("lons") + x).alias("value")))


def point_history(points: DataFrame, scenes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Daily history at each point, read from the blocks that hold it.

    A point is read from every scene whose box holds it, edges included, at the
    nearest latitude and the nearest longitude of that scene's cube, the larger
    one of a tie; points in no scene give no rows.  One row per point, series and
    day from the first to the last day that the cube holds.  Axes and spans come
    from the blocks' small columns; values are read only where points lie.
    """
    inside = (F.col("lat").between(F.col("south"), F.col("north"))
              & F.col("lon").between(F.col("west"), F.col("east")))
    placed = (join_boxes(points.select("point_id", "lat", "lon"), scenes, "lat", "lon", inside)
              .select("point_id", "scene", F.col("lat").alias("_plat"), F.col("lon").alias("_plon")))
    span = blocks.groupBy(*SERIES).agg(F.min("first_day").alias("_d0"),
                                       F.max(F.date_add("first_day", F.col("n_days") - 1)).alias("_d1"))
    axes = (blocks.select(*SERIES, F.explode("lats").alias("lat")).distinct().groupBy(*SERIES)
            .agg(F.sort_array(F.collect_list("lat")).alias("_lats"))
            .join(blocks.select(*SERIES, F.explode("lons").alias("lon")).distinct().groupBy(*SERIES)
                  .agg(F.sort_array(F.collect_list("lon")).alias("_lons")), SERIES))
    south, west = nearest_place(F.col("_lats"), F.col("_plat")), nearest_place(F.col("_lons"), F.col("_plon"))
    located = (placed.join(axes.join(span, SERIES), "scene").withColumns({"_s": south, "_x": west})
               .withColumn("_y", F.size("_lats") - 1 - F.col("_s"))
               .select("point_id", *SERIES, "_d0", "_d1", F.get("_lats", F.col("_s")).alias("lat"),
                       F.get("_lons", F.col("_x")).alias("lon"),
                       F.floor(F.col("_y") / BLOCK_CELLS).cast("int").alias("block_y"),
                       F.floor(F.col("_x") / BLOCK_CELLS).cast("int").alias("block_x"),
                       (F.col("_y") % BLOCK_CELLS).alias("_y"), (F.col("_x") % BLOCK_CELLS).alias("_x")))
    cell = [*SERIES, "block_y", "block_x", "_y", "_x"]
    # many points share a cell; each cell is taken from its blocks once
    wanted = located.select(*cell).distinct().groupBy(*cell[:-2]).agg(F.collect_list(F.struct("_y", "_x")).alias("_cells"))
    values = (blocks.join(wanted, cell[:-2])
              .select(*cell[:-2], F.explode(F.transform("_cells", lambda c: F.struct(
                  c["_y"].alias("_y"), c["_x"].alias("_x"), _values_at(c["_y"], c["_x"]).alias("days")))).alias("_c"))
              .select(*cell[:-2], "_c._y", "_c._x", F.inline("_c.days")))
    days = located.withColumn("day", F.explode(days_between(F.col("_d0"), F.col("_d1"))))
    return days.join(values, [*cell, "day"], "left").select("point_id", *SERIES, "day", "lat", "lon", "value")
