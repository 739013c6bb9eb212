"""End-to-end archive jobs: bring cubes and tiles up to date from delivered data.

Each job keeps what it did in a folder of its own: the published data, the grids
of its cubes, its ledger or tile lists.  It plans from the archive's tables and
that folder (nothing already done is touched), publishes data, and only then
records it, so a crash between the two repeats work instead of losing it.  A
second run finds nothing pending and changes nothing.
"""
from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import backlog, config, cube, fetch, ledger, tiles
from gridcube.plans.common import dataset_variables, datasets, saved_grids, scenes
from gridcube.plans.daily import (satellite_fields, scene_daily_analysis, scene_daily_hindcast,
                                  scene_daily_reanalysis)
from gridcube.plans.tiles import snapped_cells
from gridcube.sources import cube_store
from gridcube.sources.tables import table
from gridcube.sources.workdir import save, state_dir

log = logging.getLogger(__name__)

SERIES = list(cube_store.SCENE_SERIES)
ENTRY = "dataset string, version string, scene string, variable string, day date, state string"
AXES = ("dataset string, version string, scene string, variable string, "
        "stored_lats array<double>, stored_lons array<double>")
TILE_KEY = ["dataset", "version", "variable", "day", "tile_id"]
TILE = "dataset string, version string, variable string, day date, tile_id string"


def scene_fields(spark: SparkSession, base: str, owed: dict[str, list[date]]) -> DataFrame:
    """The delivered daily fields of the owed days per scene, each dataset by its own recipe.

    ``owed`` names days by dataset.  Feeds of datasets that owe nothing aren't
    read, and the others only around the owed days.
    """
    models = {"reanal": scene_daily_reanalysis, "opsan": scene_daily_analysis, "hindcast": scene_daily_hindcast}
    parts = [recipe(spark, base, owed[dataset]) for dataset, recipe in models.items() if dataset in owed]
    satellite = sorted({day for dataset, days in owed.items() if dataset not in models for day in days})
    if satellite or not parts:
        grids = saved_grids(table(spark, base, "daily_grids"), satellite)
        parts.append(satellite_fields(spark, base, grids, satellite))
    return reduce(DataFrame.unionByName, parts)


def owed_days(pending: DataFrame) -> dict[str, list[date]]:
    """The days that pending work asks for, by dataset; as few as the calendar has, however many series owe them."""
    rows = pending.select("dataset", "day").distinct().groupBy("dataset").agg(F.sort_array(F.collect_list("day")).alias("days"))
    return {r["dataset"]: r["days"] for r in rows.collect()}


def recorded(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that earlier runs recorded at ``path``; none before the first."""
    if cube_store.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _without_finished(clamped: DataFrame, folder: str) -> DataFrame:
    """Requests to overwrite that an earlier run carried out no longer overwrite."""
    done = recorded(clamped.sparkSession, f"{folder}/overwritten", "request_id bigint").distinct()
    return (clamped.join(done.withColumn("_done", F.lit(True)), "request_id", "left")
            .withColumn("overwrite", F.col("overwrite") & F.col("_done").isNull())
            .select(*clamped.columns))


def _record_finished(clamped: DataFrame, output: str, folder: str) -> None:
    (clamped.where(F.col("overwrite") & (F.col("output") == output) & (F.col("status") == "ok"))
     .select(F.col("request_id").cast("bigint").alias("request_id")).distinct()
     .write.mode("append").parquet(f"{folder}/overwritten"))


def update_cubes(spark: SparkSession, clamped: DataFrame, dataset_variables_df: DataFrame,
                 scenes_df: DataFrame, ledger_entries: DataFrame, fetch_log: DataFrame,
                 fields: Callable[[dict[str, list[date]]], DataFrame], folder: str) -> DataFrame:
    """One cube run over the state in ``folder``; returns the ledger entries it added.

    What is pending is found first; ``fields`` then gives the delivered scene
    cells for the owed days by dataset, and isn't called without any.

    Pending days that were delivered are checked against their cube's grid,
    fixed by its first field, and written on its coordinates.  Fields on
    another grid are listed in ``rejected`` and stay pending, as do the days of
    failed granules; days of granules that ended ``missing``, or ``ok``
    without data, are recorded missing.  Undeclared variables fail the run.
    """
    run = uuid.uuid4().hex
    key = SERIES + ["day"]
    clamped = save(_without_finished(clamped, folder), "requests")
    known = ledger.merge_ledger(ledger_entries.select(*key, "state").unionByName(
        recorded(spark, f"{folder}/ledger", ENTRY)))
    pending = save(backlog.pending_days(clamped, dataset_variables_df, scenes_df, known)
                   .select(*key).distinct(), "pending")
    if pending.isEmpty():
        return spark.createDataFrame([], ENTRY)
    delivered = save(fields(owed_days(pending)).join(pending, key, "left_semi"), "delivered")
    axes = recorded(spark, f"{folder}/axes", AXES)
    grids = save(cube.field_grids(delivered, SERIES, axes), "grids")
    config.require_declared(grids, dataset_variables_df)
    cube_store.upsert_fields(spark, cube.snap_cells(delivered, grids, SERIES), f"{folder}/cube",
                             series=cube_store.SCENE_SERIES)
    (grids.join(axes, SERIES, "left_anti").select(*SERIES, "stored_lats", "stored_lons")
     .dropDuplicates(SERIES).write.mode("append").parquet(f"{folder}/axes"))
    rejected = grids.where(~F.col("aligned")).select(*key, "max_shift", F.lit(run).alias("run"))
    rejected.write.mode("append").parquet(f"{folder}/rejected")
    decided = fetch.deciding_attempts(fetch_log)
    attempted = (decided.where(F.col("outcome").isin("ok", "missing"))
                 .select(*SERIES, F.explode("dates").alias("day")).distinct()
                 .join(pending, key, "left_semi"))
    entries = (grids.where("aligned").select(*key, F.lit("written").alias("state"))
               .unionByName(attempted.join(grids.select(*key), key, "left_anti")
                            .withColumn("state", F.lit("missing"))))
    (entries.withColumn("run", F.lit(run)).withColumn("recorded_at", F.current_timestamp())
     .write.mode("append").parquet(f"{folder}/ledger"))
    _record_finished(clamped, "cube", folder)
    n_rejected = rejected.count()
    n_failed = (decided.where(F.col("outcome") == "error")
                .select(*SERIES, F.explode("dates").alias("day"))
                .join(pending, key, "left_semi").join(grids.select(*key), key, "left_anti")
                .distinct().count())
    if n_rejected or n_failed:
        log.error("cube run %s failed in part: %d fields on another grid, %d days not fetched",
                  run, n_rejected, n_failed)
    return recorded(spark, f"{folder}/ledger", ENTRY + ", run string").where(F.col("run") == run).drop("run")


def build_cubes(spark: SparkSession, base: str) -> DataFrame:
    """Bring every requested scene cube up to date; returns the run's ledger entries."""
    clamped = backlog.clamped_requests(table(spark, base, "run_requests"), datasets(spark, base),
                                       dataset_variables(spark, base), scenes(spark, base))
    return update_cubes(spark, clamped, dataset_variables(spark, base), scenes(spark, base),
                        table(spark, base, "cube_ledger"), table(spark, base, "fetch_log"),
                        lambda owed: scene_fields(spark, base, owed), state_dir(spark, "build_cubes", base))


def update_tiles(spark: SparkSession, clamped: DataFrame, dataset_variables_df: DataFrame,
                 scenes_df: DataFrame, inventory: DataFrame, markers: DataFrame, fetch_log: DataFrame,
                 cells: Callable[[list[date]], DataFrame], units: DataFrame, folder: str) -> DataFrame:
    """One tile run over the state in ``folder``; returns the ``outcome`` of each tile tried.

    A pending tile whose field was delivered is either published or, holding
    no valid cell (or no cell at all), recorded as known empty.  Tiles of
    fields not delivered stay pending; those whose granules could not be
    fetched are logged as a failure.  ``cells`` gives the delivered cells of
    the owed days, and isn't called without any.
    """
    run = uuid.uuid4().hex
    clamped = save(_without_finished(clamped, folder), "requests")
    earlier = recorded(spark, f"{folder}/outcomes", TILE)
    pending = save(backlog.pending_tiles(clamped, dataset_variables_df, scenes_df,
                                         inventory.select(*TILE_KEY).unionByName(earlier), markers)
                   .select(*TILE_KEY).distinct(), "pending")
    if pending.isEmpty():
        return spark.createDataFrame([], TILE + ", outcome string")
    outputs = (dataset_variables_df.where(F.col("daily_source").isNotNull())
               .select("dataset", "version", F.col("daily_source").alias("_src"), "variable"))
    days = sorted({day for owed in owed_days(pending).values() for day in owed})
    delivered = save(cells(days), "delivered")
    named = (delivered.withColumnRenamed("variable", "_src")
             .join(outputs, ["dataset", "version", "_src"]).drop("_src"))
    tiled = tiles.with_tile(named).join(pending, TILE_KEY, "left_semi")
    rasters = save(tiles.tile_rasters(tiled.drop("tile_id", "tile_west", "tile_south"), units), "rasters")
    tiles.write_tiles(rasters, f"{folder}/tiles")
    fields = named.select("dataset", "version", "variable", "day").distinct()
    published = rasters.select(*TILE_KEY).withColumn("outcome", F.lit("published"))
    empty = (pending.join(fields, ["dataset", "version", "variable", "day"], "left_semi")
             .join(rasters.select(*TILE_KEY), TILE_KEY, "left_anti").withColumn("outcome", F.lit("empty")))
    (published.unionByName(empty).withColumn("run", F.lit(run))
     .withColumn("marked_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/outcomes"))
    _record_finished(clamped, "tiles", folder)
    field = ["dataset", "version", "variable", "day"]
    n_failed = (fetch.deciding_attempts(fetch_log).where(F.col("outcome") == "error")
                .select("dataset", "version", "variable", F.explode("dates").alias("day")).distinct()
                .join(pending, field, "left_semi").join(fields, field, "left_anti").count())
    if n_failed:
        log.error("tile run %s failed in part: %d fields not fetched", run, n_failed)
    return (recorded(spark, f"{folder}/outcomes", TILE + ", outcome string, run string")
            .where(F.col("run") == run).drop("run"))


def build_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Publish the requested tiles not yet done; returns each attempted tile's outcome."""
    dv = dataset_variables(spark, base)
    clamped = backlog.clamped_requests(table(spark, base, "run_requests"), datasets(spark, base),
                                       dv, scenes(spark, base))
    units = (dv.select("dataset", "version", "variable", "units")
             .dropDuplicates(["dataset", "version", "variable"]))
    return update_tiles(spark, clamped, dv, scenes(spark, base),
                        tiles.archive_inventory(table(spark, base, "tile_objects")),
                        table(spark, base, "empty_markers"), table(spark, base, "fetch_log"),
                        lambda days: snapped_cells(spark, base, days), units,
                        state_dir(spark, "build_tiles", base))
