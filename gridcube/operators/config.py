"""Configuration tables: variable routing and declared cube variables."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURLY_STATISTICS = ("max", "sum", "mean")


def route_variables(dataset_variables: DataFrame) -> DataFrame:
    """How each output variable is fed: ``daily``, ``hourly`` or ``skip``.

    The daily feed wins when mapped; else the hourly feed with its statistic;
    else the variable is skipped.  An hourly source with any other statistic
    is a configuration error that fails the job, naming the variable.
    """
    daily = F.col("daily_source").isNotNull()
    hourly = F.col("hourly_source").isNotNull()
    good_stat = F.col("hourly_statistic").isin(*HOURLY_STATISTICS)
    route = (F.when(daily, F.lit("daily"))
             .when(hourly & good_stat, F.lit("hourly"))
             .when(hourly, F.raise_error(F.concat(
                 F.lit("unsupported hourly statistic for variable "),
                 F.col("dataset"), F.lit("/"), F.col("version"), F.lit("/"), F.col("variable"),
                 F.lit(": "), F.coalesce(F.col("hourly_statistic"), F.lit("null")))).cast("string"))
             .otherwise(F.lit("skip")))
    source = F.when(daily, F.col("daily_source")).when(hourly, F.col("hourly_source"))
    statistic = F.when(~daily & hourly, F.col("hourly_statistic"))
    return dataset_variables.select("dataset", "version", "variable", route.alias("route"),
                                    source.alias("source"), statistic.alias("statistic"))


def add_variables(meta: DataFrame, declared: DataFrame) -> DataFrame:
    """Declare cube variables idempotently, without touching any data.

    ``meta`` holds the variables already declared (``dataset, version,
    variable, units``); ``declared`` the ones to add, possibly repeated.  Old
    variables keep their units; ``added`` marks the new ones.  Declaring the
    same set again adds nothing.
    """
    key = ["dataset", "version", "variable"]
    old = meta.select(*key, "units").dropDuplicates(key).withColumn("added", F.lit(False))
    new = (declared.select(*key, "units").join(old.select(*key), key, "left_anti")
           .groupBy(*key).agg(F.min("units").alias("units"))
           .withColumn("added", F.lit(True)))
    return old.unionByName(new)


def undeclared(cells: DataFrame, meta: DataFrame) -> DataFrame:
    """Rows of ``cells`` whose (dataset, version, variable) is not declared."""
    return cells.join(meta.select("dataset", "version", "variable"),
                      ["dataset", "version", "variable"], "left_anti")


def require_declared(cells: DataFrame, meta: DataFrame) -> None:
    """Refuse to write variables that were never declared."""
    bad = (undeclared(cells, meta).select("dataset", "version", "variable")
           .distinct().limit(5).collect())
    if bad:
        names = ", ".join(f"{r.dataset}/{r.version}/{r.variable}" for r in bad)
        raise ValueError(f"undeclared cube variables: {names}")
