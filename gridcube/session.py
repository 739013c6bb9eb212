"""Session settings suited to the archive jobs.

Operators never create sessions; command-line tools, benchmarks and tests do,
through :func:`local_session`.  On a cluster, pass your own session.
"""
from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution (runtime
# broadcast of small sides, skew splitting, partition coalescing) and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """A local session with the archive settings (tests, benchmarks, notebooks)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("gridcube")
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    conf["spark.driver.memory"] = memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
