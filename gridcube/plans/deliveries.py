"""Delivered raster files: scanned, and loaded into daily scene cubes once each."""
from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions.geo import wrap_lon
from gridcube.operators.normalize import clip_footprint, crop_bbox, sentinel_masked
from gridcube.plans.common import dataset_variables, datasets, scenes
from gridcube.plans.jobs import recorded
from gridcube.sources import cube_store, rasters
from gridcube.sources.tables import table
from gridcube.sources.workdir import save, state_dir

log = logging.getLogger(__name__)

FILE = ["path", "delivered_at", "size_bytes"]
CELL = ["scene", "dataset", "version", "variable", "day", "lat", "lon"]
CUBE = ("day date, lat double, lon double, value float, path string, delivered_at timestamp, "
        "dataset string, version string, scene string, variable string")


def delivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Delivered files with the source of their dataset, which names their reader."""
    sources = datasets(spark, base).select("dataset", "version", "source", F.col("nodata").alias("sentinel"))
    return table(spark, base, "raster_files").join(sources, ["dataset", "version"], "left")


def scan_rasters(spark: SparkSession, base: str) -> DataFrame:
    """The pixels of every delivered raster file, and an error row for each damaged one."""
    # one file may unpack to gigabytes, so files are dealt out one by one, not by size
    files = delivered_files(spark, base)
    return rasters.scan_rasters(files.repartition("path"))


def daily_cells(pixels: DataFrame, files: DataFrame, outputs: DataFrame, scenes_df: DataFrame) -> DataFrame:
    """Pixels as cells of the daily outputs they feed, for every scene that their source's rule gives them to."""
    feeds = (outputs.where(F.col("daily_source").isNotNull())
             .select("dataset", "version", F.col("daily_source").alias("_source"), F.col("variable").alias("_output")))
    value = sentinel_masked(F.col("value"), F.coalesce("sentinel", "nodata"))
    cells = (pixels.join(files.select("path", "dataset", "version", "source", "sentinel", "delivered_at"), "path")
             .withColumnRenamed("variable", "_source").join(feeds, ["dataset", "version", "_source"])
             .select("source", "dataset", "version", F.col("_output").alias("variable"), F.to_date("ts").alias("day"), "lat",
                     wrap_lon(F.col("lon")).alias("lon"), value.alias("value"), "path", "delivered_at"))
    sizes = {name: source.cell_size for name, source in rasters.SOURCES.items()}
    columns = [*CELL, "value", "path", "delivered_at"]
    by_centre = cells.where(F.col("source").isin([name for name, size in sizes.items() if not size]))
    found = crop_bbox(by_centre, scenes_df).select(*columns)
    for size in sorted({size for size in sizes.values() if size}):
        by_area = cells.where(F.col("source").isin([name for name, s in sizes.items() if s == size]))
        found = found.unionByName(clip_footprint(by_area, scenes_df, size).select(*columns))
    return found


def load_files(files: DataFrame, outputs: DataFrame, scenes_df: DataFrame, folder: str) -> None:
    """Load the files that ``folder`` doesn't list yet into its cube, its ledger and its lists, in this order.

    Damaged files are listed in ``set_aside`` with the reason; they reach neither
    cube nor ledger.  A run that breaks off lists nothing, so the next one repeats
    its files, which changes nothing in the cube.
    """
    spark = files.sparkSession
    known = recorded(spark, f"{folder}/loaded", "path string, delivered_at timestamp, size_bytes bigint")
    new = files.join(known, FILE, "left_anti")
    listed = save(new.drop("content"), "new-files")
    if listed.isEmpty():
        return
    pixels = save(rasters.scan_rasters(new.repartition("path")), "pixels")
    damaged = pixels.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    sound = pixels.join(damaged.select("path"), "path", "left_anti")
    cells = save(daily_cells(sound, listed, outputs, scenes_df).withColumn("period", F.date_format("day", "yyyy-MM")), "cells")
    if not cells.isEmpty():
        parts = [*cube_store.SCENE_SERIES, "period"]
        cube_store.merge_newest(cells, f"{folder}/cube", parts, [*CELL, "period"], ["delivered_at", "path"])
        days = cells.select("dataset", "version", "scene", "variable", "day").distinct().withColumn("state", F.lit("written"))
        days.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/ledger")
    damaged.write.mode("append").parquet(f"{folder}/set_aside")
    listed.select("path", "delivered_at", F.col("size_bytes").cast("bigint").alias("size_bytes")).write.mode("append").parquet(f"{folder}/loaded")
    count = damaged.count()
    if count:
        log.error("%d damaged files set aside; see %s/set_aside", count, folder)


def load_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Load all delivered files not loaded before; returns the daily scene cubes, with the file each cell came from."""
    folder = state_dir(spark, "deliveries", base)
    load_files(delivered_files(spark, base), dataset_variables(spark, base), scenes(spark, base), folder)
    return recorded(spark, f"{folder}/cube", CUBE).select(*CELL, "value", "path")
