"""Reading the archive's Parquet tables.

Each table lives at ``{base}/{name}.parquet``.  Readers only select columns;
Catalyst prunes the rest and pushes later filters into the scan.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "datasets", "dataset_variables", "scenes", "hourly_fields", "forecast_cycles",
    "daily_grids", "cube_ledger", "fetch_log", "tile_objects", "empty_markers",
    "run_requests", "query_points",
)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One archive table from the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
