"""Daily values from the hourly feed read as a stream.

Each micro-batch is handled by ``foreachBatch``:

1. Its raw rows are appended to a *landed* table partitioned by calendar
   date, so any day can later be re-read by partition pruning.
2. The day labels it touches (the calendar date of each row, and its
   hour-ending date) are recomputed from the landed rows of those dates and
   the next, with the batch operators (latest revision wins, repeats count
   once, completeness over all cells).
3. Complete days replace their whole field in the output cube.  A late row
   for an emitted day simply rewrites that day.

The batch function is idempotent: replaying a batch after a failure lands
duplicate rows, which deduplication collapses, and rewrites the same fields.
Progress is kept in the stream checkpoint, so a restart resumes with the files
not yet processed.  The result is defined on event time, not arrival order.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions.days import day_label
from gridcube.operators.daily import daily_stats
from gridcube.operators.normalize import crop_bbox, in_some_scene
from gridcube.sources import cube_store

RAW_COLUMNS = ["variable", "ts", "lat", "lon", "value", "ingested_at"]
CUBE_SCHEMA = ("dataset string, version string, variable string, day date, lat double, "
               "lon double, value float")
SCENE_CUBE_SCHEMA = ("dataset string, version string, scene string, variable string, day date, "
                     "lat double, lon double, value float")
LEDGER_SCHEMA = ("dataset string, version string, scene string, variable string, day date, "
                 "state string, recorded_at timestamp, run_id bigint")


def hourly_stream(spark: SparkSession, folder: str, glob: str | None, schema,
                  max_files: int | None = None) -> DataFrame:
    """The hourly feed in ``folder`` as a file stream.

    ``glob`` names the tables to read there, each one file or a folder of part
    files.  It stands in braces because a stream accepts the path of a single
    file only as a pattern.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)


def _touched_days(spark: SparkSession, batch: DataFrame, land_path: str):
    """Landed rows of every calendar date needed to recompute the batch's labels.

    The dates, one for each day that the batch touches, go into the filter as
    literals, so only their partitions are read.
    """
    labels = batch.select("variable", F.explode(F.array(
        day_label(F.col("ts"), "calendar"), day_label(F.col("ts"), "hour_ending"))).alias("day")).distinct()
    dates = labels.select(F.explode(F.array(F.col("day"), F.date_add("day", 1))).alias("d")).distinct()
    landed = spark.read.parquet(land_path)
    return landed.where(F.col("ts_day").isin([r.d for r in dates.collect()])), labels


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, routes: DataFrame,
                  paths: dict, scenes: DataFrame | None = None) -> None:
    """Land one micro-batch and rewrite the complete days it touches.

    Without ``scenes`` the output cube is keyed by (dataset, version,
    variable); with them every cell goes to each scene holding its centre, the
    cube is keyed per scene, and each written scene day is appended to the
    ledger after the data.
    """
    rows = batch.select(*RAW_COLUMNS).persist()
    try:
        if rows.limit(1).count() == 0:
            return
        (rows.withColumn("ts_day", F.to_date("ts"))
         .write.mode("append").partitionBy("ts_day").parquet(paths["landed"]))
        landed, labels = _touched_days(spark, rows, paths["landed"])
        near = landed if scenes is None else in_some_scene(landed, scenes)
        days = daily_stats(near, routes, landed)
        touched = routes.select("dataset", "version", F.col("variable").alias("_out"),
                                F.col("source").alias("variable")).join(labels, "variable")
        fresh = days.join(touched.select("dataset", "version", F.col("_out").alias("variable"), "day"),
                          ["dataset", "version", "variable", "day"], "left_semi")
        if scenes is None:
            cube_store.upsert_fields(spark, fresh, paths["cube"])
            return
        placed = crop_bbox(fresh, scenes).select("dataset", "version", "scene", "variable", "day",
                                                 "lat", "lon", "value").persist()
        try:
            cube_store.upsert_fields(spark, placed, paths["cube"],
                                     series=("dataset", "version", "scene", "variable"))
            (placed.select("dataset", "version", "scene", "variable", "day").distinct()
             .withColumn("state", F.lit("written"))
             .withColumn("recorded_at", F.current_timestamp())
             .withColumn("run_id", F.lit(batch_id).cast("bigint"))
             .write.mode("append").parquet(paths["ledger"]))
        finally:
            placed.unpersist()
    finally:
        rows.unpersist()


def run_hourly_load(spark: SparkSession, stream: DataFrame, routes: DataFrame, paths: dict,
                    scenes: DataFrame | None = None) -> None:
    """Process every available file of the stream, then stop.

    ``paths`` names folders for ``landed``, ``cube``, ``checkpoint`` and, with
    scenes, ``ledger``.  Run again with the same paths to pick up new files.
    """
    routes = routes.where(F.col("route") == "hourly") if "route" in routes.columns else routes
    routes = routes.select("dataset", "version", "variable", "source", "statistic").persist()
    routes.count()
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: process_batch(spark, df, bid, routes, paths, scenes))
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    routes.unpersist()
