"""Cubes: learned grids, alignment, dense and wide views, point and area series.

A cube holds one row per written cell and day; an unwritten day has no rows
and reads back empty.  The grid of a cube is learned from delivered data and
kept as an axes table, never assumed to be ``origin + i * step`` (Gaussian
latitudes are uneven).
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcube.functions.axes import first_from, nearest_place
from gridcube.functions.days import days_between
from gridcube.functions.lattice import dense_lattice
from gridcube.operators.normalize import crop_bbox

FIELD_KEY = ["dataset", "version", "variable"]

# Coordinates agree when |a - s| <= ATOL + RTOL * |s|, s the stored one.
ATOL = 1e-6
RTOL = 1e-5


def _axis_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct (keys..., axis, coord) of the lat and lon columns."""
    return (df.select(*keys, F.explode(F.array(
        F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("coord")),
        F.struct(F.lit("lon").alias("axis"), F.col("lon").alias("coord")))).alias("_a"))
        .select(*keys, "_a.axis", "_a.coord").distinct())


def _numbered(axis_rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys, "axis").orderBy("coord")
    return axis_rows.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def derive_axes(daily: DataFrame, scenes: DataFrame) -> DataFrame:
    """Each scene's grid, learned from the first delivered field of a dataset.

    The first field is the earliest day and, on it, the alphabetically first
    variable.  Its cells whose centre lies in a scene box give that scene's
    distinct latitudes and longitudes, numbered from 0 in ascending order.
    Later deliveries never change the axes.
    """
    fields = daily.select("dataset", "version", "day", "variable").distinct()
    first = (fields.groupBy("dataset", "version")
             .agg(F.min(F.struct("day", "variable")).alias("_f"))
             .select("dataset", "version", F.col("_f.day").alias("day"),
                     F.col("_f.variable").alias("variable")))
    cells = (daily.join(first, ["dataset", "version", "day", "variable"], "left_semi")
             .select("dataset", "version", "lat", "lon").distinct())
    in_scene = crop_bbox(cells, scenes)
    keys = ["dataset", "version", "scene"]
    return _numbered(_axis_rows(in_scene, keys), keys).select(*keys, "axis", "idx", "coord")


def field_grids(cells: DataFrame, keys: list[str] = FIELD_KEY,
                known: DataFrame | None = None) -> DataFrame:
    """Every field's grid beside the stored grid of its variable, and how they agree.

    A field is one day of the variable that ``keys`` name.  The stored grid is
    the one in ``known`` (keys, ``stored_lats``, ``stored_lons``) or else that
    of the earliest day here.  A field is ``aligned`` when both axes have the
    stored length and every coordinate is within ``1e-6 + 1e-5 * |stored|`` of
    the stored one at the same position; ``max_shift`` is the largest
    difference when the lengths match.  One row per field: keys, ``day``,
    ``lats``, ``lons``, ``stored_lats``, ``stored_lons``, ``aligned``, ``max_shift``.
    """
    def axis(name):
        return F.array_sort(F.collect_list(F.when(F.col("axis") == name, F.col("coord"))))

    grids = (_axis_rows(cells, keys + ["day"]).groupBy(*keys, "day")
             .agg(axis("lat").alias("lats"), axis("lon").alias("lons")))
    first = (grids.groupBy(*keys).agg(F.min_by(F.struct("lats", "lons"), "day").alias("_f"))
             .select(*keys, F.col("_f.lats").alias("stored_lats"), F.col("_f.lons").alias("stored_lons")))
    if known is not None:
        first = first.join(known, keys, "left_anti").unionByName(known)
    same_shape = ((F.size("lats") == F.size("stored_lats"))
                  & (F.size("lons") == F.size("stored_lons")))
    pairs = F.arrays_zip(F.concat("lats", "lons").alias("here"),
                         F.concat("stored_lats", "stored_lons").alias("stored"))
    return (grids.join(first, keys).withColumn("_pairs", F.when(same_shape, pairs))
            .withColumn("aligned", F.coalesce(F.forall("_pairs", lambda p: F.abs(
                p["here"] - p["stored"]) <= ATOL + RTOL * F.abs(p["stored"])), F.lit(False)))
            .withColumn("max_shift", F.array_max(F.transform(
                "_pairs", lambda p: F.abs(p["here"] - p["stored"]))))
            .drop("_pairs"))


def align_grid(cells: DataFrame) -> DataFrame:
    """Per field: the length of its axes and whether they match the stored grid."""
    return field_grids(cells).select(
        *FIELD_KEY, "day", F.size("lats").alias("n_lat"), F.size("lons").alias("n_lon"),
        "aligned", "max_shift")


def snap_cells(cells: DataFrame, grids: DataFrame, keys: list[str] = FIELD_KEY) -> DataFrame:
    """Cells on the stored coordinates, without the fields whose grid was rejected.

    ``grids`` comes from :func:`field_grids`, saved.  Most fields match their
    stored grid exactly and pass through; only the coordinates of shifted
    fields are looked up.
    """
    field = keys + ["day"]
    shifted = grids.where(F.col("aligned") & (F.col("max_shift") > 0))

    def moves(axis):
        pairs = F.arrays_zip(F.col(f"{axis}s").alias("here"), F.col(f"stored_{axis}s").alias("stored"))
        return shifted.select(*field, F.explode(pairs).alias("_p")).select(
            *field, F.col("_p.here").alias(axis), F.col("_p.stored").alias(f"_{axis}"))

    return (cells.join(grids.where(~F.col("aligned")).select(*field), field, "left_anti")
            .join(moves("lat"), field + ["lat"], "left").join(moves("lon"), field + ["lon"], "left")
            .withColumn("lat", F.coalesce("_lat", "lat")).withColumn("lon", F.coalesce("_lon", "lon"))
            .select(*cells.columns))


def variable_grids(grids: DataFrame) -> DataFrame:
    """One row per variable: its stored axes, first and last delivered day."""
    return grids.groupBy(*FIELD_KEY).agg(
        F.any_value("stored_lats").alias("_lats"), F.any_value("stored_lons").alias("_lons"),
        F.min("day").alias("_d0"), F.max("day").alias("_d1"))


def dense_view(snapped: DataFrame, grids: DataFrame) -> DataFrame:
    """Every stored cell for every day of each variable's delivered range.

    Days run from the first to the last delivered day; a day or cell never
    delivered, or a rejected field, reads back as null.  Cells are gathered
    into one array for each day and latitude, laid out along the stored
    longitudes; only delivered cells are shuffled, never the empty lattice.
    """
    row = FIELD_KEY + ["day", "lat"]
    given = snapped.groupBy(*row).agg(F.array_sort(F.collect_list(F.struct("lon", "value"))).alias("_cells"))
    days = variable_grids(grids).select(*FIELD_KEY, "_lats", "_lons",
                                        F.explode(days_between(F.col("_d0"), F.col("_d1"))).alias("day"))
    rows = days.select(*FIELD_KEY, "day", F.explode("_lats").alias("lat"), "_lons").join(given, row, "left")
    # a row that lacks no cell is in order already; others are searched for their places
    placed = F.transform("_cells", lambda c: F.struct(first_from(F.col("_lons"), c["lon"]).alias("k"), c["value"].alias("value")))
    values = (F.when(F.size("_cells") == F.size("_lons"), F.col("_cells.value"))
              .when(F.size("_cells") > 0, dense_lattice(placed, F.size("_lons")))
              .otherwise(F.array_repeat(F.lit(None).cast("float"), F.size("_lons"))))
    return rows.select(*row, F.inline(F.arrays_zip(F.col("_lons").alias("lon"), values.alias("value"))))


def nearest_on_axis(axis_values, target):
    """The value of an ascending axis nearest ``target``; ties go to the larger value."""
    return F.get(axis_values, nearest_place(axis_values, target))


def _nearest_series(located: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Daily values at located cells, null where there is none.

    ``located`` has a row per point with its cell and the days ``_d0`` to
    ``_d1``.  The cells are cut down to the located ones before anything else
    is done with them, so the field around them is read but never shuffled.
    """
    cell = keys + ["lat", "lon"]
    values = (cells.join(located.select(*cell).distinct(), cell, "left_semi")
              .groupBy(*cell, "day").agg(F.max("value").alias("value")))
    days = located.withColumn("day", F.explode(days_between(F.col("_d0"), F.col("_d1"))))
    return days.join(values, cell + ["day"], "left")


def point_values(points: DataFrame, snapped: DataFrame, grids: DataFrame) -> DataFrame:
    """Daily values of every variable at its stored cell nearest each point.

    Each axis is matched on its own with no distance limit, so points far off
    the grid get the edge cell.  One row per variable, point and day of the
    variable's range, null where the cube holds nothing.  ``snapped`` may hold
    a cell more than once; its largest value counts.
    """
    located = (points.select("point_id", F.col("lat").alias("_plat"), F.col("lon").alias("_plon"))
               .crossJoin(variable_grids(grids))
               .select(*FIELD_KEY, "point_id", "_d0", "_d1",
                       nearest_on_axis(F.col("_lats"), F.col("_plat")).alias("lat"),
                       nearest_on_axis(F.col("_lons"), F.col("_plon")).alias("lon")))
    return _nearest_series(located, snapped, FIELD_KEY).select(
        *FIELD_KEY, "point_id", "day", "lat", "lon", "value")


def point_series(points: DataFrame, snapped: DataFrame, grids: DataFrame) -> DataFrame:
    """Daily series of one variable at each point; see :func:`point_values`."""
    return point_values(points, snapped, grids).select("point_id", "day", "lat", "lon", "value")


def area_series(cells: DataFrame, scenes: DataFrame) -> DataFrame:
    """Daily mean and maximum over each scene's cells (centre rule).

    ``n_cells`` counts cells with a value.  Aggregation is partial before the
    shuffle, so a scene holding most cells does not overload one task.
    """
    in_scene = crop_bbox(cells, scenes)
    v = F.col("value").cast("double")
    return (in_scene.groupBy("scene", "day")
            .agg(F.count(v).alias("n_cells"), F.avg(v).alias("mean_value"),
                 F.max(v).alias("max_value")))


def wide_view(snapped: DataFrame, variables: list[str]) -> DataFrame:
    """Variables side by side per day and cell, null where one has no row."""
    return (snapped.groupBy("day", "lat", "lon").pivot("variable", variables)
            .agg(F.max("value")))
