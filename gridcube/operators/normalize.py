"""Standard grids: one longitude convention, one no-data convention, cropping.

No data is always NULL, never NaN: Spark's ``max``, ``avg`` and ``sum`` return
NaN as soon as one input is NaN, so non-finite values are nulled first.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.functions.geo import centre_in_box, footprint_overlaps, wrap_lon
from gridcube.functions.joins import join_boxes, keep_in_boxes

CELL_KEY = ["variable", "ts", "lat", "lon"]


def finite_or_null(v: Column) -> Column:
    """The value, or null when it is null, NaN or infinite."""
    return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)


def latest_revision(hourly: DataFrame, lon_col: str = "lon") -> DataFrame:
    """One row per (variable, ts, lat, lon): the latest ingested revision.

    Among rows ingested at the same instant the largest value wins, nulls
    lowest; exact repeats collapse.  The value is then made null when NaN or
    infinite, or when no revision says when it was ingested.  Rows are first
    hash-partitioned by cell, (variable, lat, lon), so that the daily
    aggregates downstream, which group by the same cell and a day label, run in
    the same partitions without another shuffle.  Nearly every row has a key of
    its own.  The largest pair of instant and value is therefore found by
    sorting, which takes a fraction of the memory of hash tables and can spill.
    """
    by_cell = hourly.repartition("variable", "lat", lon_col)
    best = (by_cell.groupBy("variable", "lat", lon_col, "ts")
            .agg(F.max(F.struct("ingested_at", "value")).alias("_newest")))
    value = F.when(F.col("_newest.ingested_at").isNotNull(), F.col("_newest.value"))
    return best.select("variable", "ts", "lat", lon_col, finite_or_null(value).alias("value"))


def standardize_hourly(hourly: DataFrame) -> DataFrame:
    """Validated hourly feed: one value per variable, hour and cell.

    Longitudes are wrapped to [-180, 180) before deduplication; values that
    were already in range keep their exact bits.
    """
    wrapped = hourly.select("variable", "ts", "lat", wrap_lon(F.col("lon")).alias("lon"),
                            "value", "ingested_at")
    return latest_revision(wrapped).select("variable", "ts", "lat", "lon", "value")


def hourly_cleaning_report(hourly: DataFrame) -> DataFrame:
    """Counts of rows read, kept, and dropped as exact repeats or superseded revisions.

    Each distinct row is counted with its multiplicity, then each key with its
    distinct rows; one final aggregation sums them.
    """
    rows = (hourly.groupBy("variable", "ts", "lat", "lon", "value", "ingested_at")
            .agg(F.count(F.lit(1)).alias("_n")))
    keys = (rows.groupBy("variable", "ts", "lat", "lon")
            .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
    return keys.agg(F.sum("_rows").cast("bigint").alias("rows_read"),
                    F.count(F.lit(1)).alias("rows_kept"),
                    (F.sum("_rows") - F.sum("_distinct")).cast("bigint").alias("repeats_dropped"),
                    (F.sum("_distinct") - F.count(F.lit(1))).cast("bigint").alias("revisions_dropped"))


def wrap_longitude(df: DataFrame, lon: str = "lon") -> DataFrame:
    """The same rows with 0..360 longitudes mapped to [-180, 180)."""
    return df.withColumn(lon, wrap_lon(F.col(lon)))


def sentinel_masked(value: Column, sentinel: Column) -> Column:
    """Null when null, NaN, infinite or equal to the sentinel compared as float32."""
    hit = sentinel.isNotNull() & (value == sentinel.cast("float"))
    return F.when(~hit, finite_or_null(value))


def mask_nodata(daily: DataFrame, datasets: DataFrame) -> DataFrame:
    """Daily-grid rows with sentinel and non-finite values turned into NULL.

    The sentinel configured for the dataset beats the one written in the file;
    with neither, only non-finite values are masked.  Repeats are kept.
    """
    cfg = datasets.select("dataset", "version",
                                            F.col("nodata").alias("_cfg_nodata"))
    joined = daily.join(cfg, ["dataset", "version"], "left")
    sentinel = F.coalesce(F.col("_cfg_nodata"), F.col("nodata"))
    return joined.select("dataset", "version", "variable", "day", "lat", "lon",
                         sentinel_masked(F.col("value"), sentinel).alias("value"))


def masked_cells(daily: DataFrame, datasets: DataFrame) -> DataFrame:
    """One masked value per (dataset, version, variable, day, lat, lon).

    Repeated deliveries of a cell collapse to their largest non-null masked
    value, null if none.
    """
    return (mask_nodata(daily, datasets)
            .groupBy("dataset", "version", "variable", "day", "lat", "lon")
            .agg(F.max("value").alias("value")))


def crop_bbox(cells: DataFrame, scenes: DataFrame, lat: str = "lat", lon: str = "lon",
              bin_deg: float = 1.0) -> DataFrame:
    """Pairs each cell with every scene whose box holds its centre, edges included.

    Works on either longitude convention: the comparison uses the wrapped
    longitude, so a box crossing longitude 0 selects cells on both sides of a
    0..360 grid, while the cell keeps its stored longitude.  Adds ``scene``.
    """
    boxes = scenes.select("scene", "west", "south", "east", "north")
    keyed = cells.withColumn("_wlon", wrap_lon(F.col(lon)))
    inside = centre_in_box(F.col(lat), F.col("_wlon"))
    out = join_boxes(keyed, boxes, lat, "_wlon", inside, bin_deg)
    return out.drop("_wlon", "west", "south", "east", "north")


def in_some_scene(cells: DataFrame, scenes: DataFrame, cell_size: float = 0.0,
                  lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The cells that some scene holds, unchanged and each once.

    By centre, or with a ``cell_size`` by the cell's area.  Applied before
    grouping, it keeps the rest of the globe out of the shuffle.
    """
    half = cell_size / 2
    boxes = scenes.select("west", "south", "east", "north")
    inside = (footprint_overlaps(F.col(lat), F.col("_wlon"), half) if cell_size
              else centre_in_box(F.col(lat), F.col("_wlon")))
    keyed = cells.withColumn("_wlon", wrap_lon(F.col(lon)))
    return keep_in_boxes(keyed, boxes, lat, "_wlon", inside, margin=half).drop("_wlon")


def clip_footprint(cells: DataFrame, scenes: DataFrame, cell_size: float = 0.05,
                   lat: str = "lat", lon: str = "lon", bin_deg: float = 1.0) -> DataFrame:
    """Pairs each cell with every scene its area overlaps with positive area.

    A cell spans ``lat ± cell_size / 2`` and ``lon ± cell_size / 2``.  Adds ``scene``.
    """
    half = cell_size / 2
    boxes = scenes.select("scene", "west", "south", "east", "north")
    keyed = cells.withColumn("_wlon", wrap_lon(F.col(lon)))
    inside = footprint_overlaps(F.col(lat), F.col("_wlon"), half)
    out = join_boxes(keyed, boxes, lat, "_wlon", inside, bin_deg, margin=half)
    return out.drop("_wlon", "west", "south", "east", "north")


def analysis_step(cycles: DataFrame) -> DataFrame:
    """The analysis (step 0) of each operational cycle, chosen by value.

    A cycle whose file lacks step 0 contributes nothing.  One row per
    (variable, cycle_ts, lat, lon), holding the largest non-null value.
    """
    return (cycles.where((F.col("product") == "analysis") & (F.col("step_h") == 0))
            .groupBy("variable", "cycle_ts", "lat", "lon")
            .agg(F.max("value").alias("value")))


def valid_time(cycles: DataFrame) -> DataFrame:
    """Forecast steps flattened to one hourly axis: ``valid_ts = cycle_ts + step_h``."""
    dedup = (cycles.where(F.col("product") == "forecast")
             .groupBy("variable", "cycle_ts", "step_h", "lat", "lon")
             .agg(F.max("value").alias("value")))
    valid = F.col("cycle_ts") + F.make_dt_interval(F.lit(0), F.col("step_h"))
    return dedup.select("variable", "cycle_ts", "step_h", valid.alias("valid_ts"),
                        "lat", "lon", "value")
