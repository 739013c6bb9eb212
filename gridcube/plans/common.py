"""Configuration tables as the jobs read them, and shared report parameters."""
from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.functions.days import on_days
from gridcube.operators.cube import FIELD_KEY, field_grids
from gridcube.operators.normalize import in_some_scene, masked_cells
from gridcube.sources.tables import table
from gridcube.sources.workdir import save

# Publication date at which the archive's catalog and status reports are run.
REPORT_AS_OF = "2024-03-09"


def datasets(spark: SparkSession, base: str) -> DataFrame:
    """Dataset settings, one row per (dataset, version)."""
    return table(spark, base, "datasets").dropDuplicates(["dataset", "version"])


def dataset_variables(spark: SparkSession, base: str) -> DataFrame:
    """Output variables, one row per (dataset, version, variable)."""
    return table(spark, base, "dataset_variables").dropDuplicates(["dataset", "version", "variable"])


def scenes(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "scenes")


def daily_grids(spark: SparkSession, base: str, dataset: str | None = None,
                version: str | None = None, variable: str | None = None) -> DataFrame:
    """Daily grid rows, optionally of one dataset, version and variable.

    The filters are plain column predicates, pushed into the Parquet scan.
    """
    df = table(spark, base, "daily_grids")
    for col, val in (("dataset", dataset), ("version", version), ("variable", variable)):
        if val is not None:
            df = df.where(F.col(col) == val)
    return df


def masked(spark: SparkSession, base: str, dataset: str | None = None, days: list[date] | None = None) -> DataFrame:
    """Masked cells of the daily grids, optionally of one dataset or some days."""
    rows = daily_grids(spark, base, dataset)
    return masked_cells(rows if days is None else rows.where(on_days(F.col("day"), days)), datasets(spark, base))


def masked_in_scenes(spark: SparkSession, base: str, dataset: str | None = None,
                     version: str | None = None, variable: str | None = None,
                     cell_size: float = 0.0, days: list[date] | None = None) -> DataFrame:
    """Masked cells that some scene holds; the others are dropped before the grouping."""
    rows = daily_grids(spark, base, dataset, version, variable)
    rows = rows if days is None else rows.where(on_days(F.col("day"), days))
    near = in_some_scene(rows, scenes(spark, base), cell_size)
    return masked_cells(near, datasets(spark, base))


def saved_grids(daily: DataFrame, days: list[date] | None = None) -> DataFrame:
    """The grid check of delivered daily fields, made once and saved for all that use it.

    With ``days`` only their fields are checked, against the first field of each variable.
    """
    if days is None:
        return save(field_grids(daily), "grids")
    first = save(daily.groupBy(*FIELD_KEY).agg(F.min("day").alias("day")), "first-days")
    opened = [r["day"] for r in first.select("day").distinct().collect()]  # a few for each configured variable
    known = field_grids(daily.where(on_days(F.col("day"), opened)).join(first, [*FIELD_KEY, "day"], "left_semi"))
    return save(field_grids(daily.where(on_days(F.col("day"), days)),
                            known=known.select(*FIELD_KEY, "stored_lats", "stored_lons")), "grids")
