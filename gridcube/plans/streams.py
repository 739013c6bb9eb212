"""Streaming jobs over the hourly feed, run to the end of the available files."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators.config import route_variables
from gridcube.plans.common import dataset_variables, scenes
from gridcube.plans.daily import DAILY_STATS_SQL, REANALYSIS
from gridcube.sources import cube_store
from gridcube.sources.tables import table
from gridcube.sources.workdir import state_dir
from gridcube.streaming.hourly import (CUBE_SCHEMA, SCENE_CUBE_SCHEMA, hourly_stream,
                                       run_hourly_load)


def _paths(spark, purpose, base, names):
    """The same folders in every run, so a restart reads only files it has not read yet."""
    root = state_dir(spark, purpose, base)
    return {n: f"{root}/{n}" for n in names}


def stream_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily statistics of every hourly-routed output, loaded from the feed as a stream."""
    schema = table(spark, base, "hourly_fields").schema
    stream = hourly_stream(spark, base, "hourly_fields.parquet", schema)
    paths = _paths(spark, "stream_daily", base, ["landed", "cube", "checkpoint"])
    run_hourly_load(spark, stream, route_variables(dataset_variables(spark, base)), paths)
    return cube_store.read_cube(spark, paths["cube"], CUBE_SCHEMA)


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Reanalysis scene cubes and ledger loaded incrementally from the hourly feed."""
    ds, ver = REANALYSIS
    schema = table(spark, base, "hourly_fields").schema
    stream = hourly_stream(spark, base, "hourly_fields.parquet", schema)
    routes = route_variables(dataset_variables(spark, base)).where(
        (F.col("dataset") == ds) & (F.col("version") == ver))
    paths = _paths(spark, "stream_ingest", base, ["landed", "cube", "checkpoint", "ledger"])
    run_hourly_load(spark, stream, routes, paths, scenes(spark, base))
    return (cube_store.read_cube(spark, paths["cube"], SCENE_CUBE_SCHEMA)
            .select("scene", "variable", "day", "lat", "lon", "value"))


STREAM_DAILY_SQL = DAILY_STATS_SQL

STREAM_INGEST_SQL = "with ds as (" + DAILY_STATS_SQL + """)
select s.scene, c.variable, c.day, c.lat, c.lon, c.value
from ds c join scenes s on c.lat between s.south and s.north and c.lon between s.west and s.east
where c.dataset = 'reanal' and c.version = 'daily-agg'
"""
