"""Parquet cube tables updated by whole fields.

A field is one (dataset, version, variable, day), or with a scene in the
series, one (dataset, version, scene, variable, day).  The table is
partitioned by the series columns and a period column (``month`` by default;
``day`` gives the smallest rewrites, ``year`` the fewest files).  An upsert rewrites only the
partitions that new fields touch, with dynamic partition overwrite; rows of
other fields in those partitions are carried over.  Writing the same fields
again gives the same table, in any order or split.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.sources.workdir import save

SERIES = ("dataset", "version", "variable")
SCENE_SERIES = ("dataset", "version", "scene", "variable")
PERIOD_FORMAT = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def _with_period(df: DataFrame, period: str) -> DataFrame:
    return df.withColumn("period", F.date_format("day", PERIOD_FORMAT[period]))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_cube(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The cube table at ``path`` without its period column.

    With a DDL ``schema`` the columns come back in its order and types.
    """
    if not schema:
        return spark.read.parquet(path).drop("period")
    names = [part.split()[0] for part in schema.split(",")]
    return spark.read.schema(schema + ", period string").parquet(path).select(*names)


# Size in degrees of the spatial blocks that spread one table partition over
# several write tasks and files, so a hot series never lands in one task.
SPREAD_DEG = 10


def _spread(df: DataFrame, parts: list[str]) -> DataFrame:
    if "lat" in df.columns and "lon" in df.columns:
        return df.repartition(*parts, F.floor(F.col("lat") / SPREAD_DEG),
                              F.floor(F.col("lon") / SPREAD_DEG))
    return df.repartition(*parts)


def merge_into(spark: SparkSession, new: DataFrame, path: str, parts: list[str],
               keys: list[str], sort: list[str] | None = None) -> None:
    """Replace the rows of ``path`` sharing ``keys`` with ``new``, touching only its partitions.

    Partitions (by ``parts``) that receive no new row are left as they are.
    Within a touched partition, old rows whose ``keys`` do not occur in
    ``new`` are carried over, so the result is the same in any order of writes.
    New rows are computed once, and merged rows saved before the old partitions
    are replaced, so that a run that is lost in between can't take them along.
    """
    merged = new
    if exists(spark, path) and not spark.read.schema(new.schema).parquet(path).isEmpty():
        new = save(new, "new-rows")
        old = spark.read.schema(new.schema).parquet(path).select(*new.columns)
        touched = new.select(*parts).distinct()
        carried = (old.join(touched, parts, "left_semi")
                   .join(new.select(*keys).distinct(), keys, "left_anti"))
        merged = save(carried.unionByName(new), "merged-rows")
    (_spread(merged, parts).sortWithinPartitions(*(sort or parts))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def merge_newest(new: DataFrame, path: str, parts: list[str], keys: list[str], newest: list[str]) -> None:
    """Merge rows into ``path`` so that of those sharing ``keys`` the one with the largest ``newest`` stays.

    The result is the same in whatever order or portions rows arrive.  Only
    partitions that receive a row are read and rewritten.
    """
    spark = new.sparkSession
    rows = new
    if exists(spark, path):
        new = save(new, "new-rows")
        old = spark.read.schema(new.schema).parquet(path).select(*new.columns)
        rows = old.join(new.select(*parts).distinct(), parts, "left_semi").unionByName(new)
    rest = [c for c in new.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*newest)).alias("_best")).select(*keys, "_best.*")
    (_spread(save(best.select(*new.columns), "merged-rows"), parts).sortWithinPartitions(*parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def upsert_fields(spark: SparkSession, new: DataFrame, path: str, period: str = "month",
                  series: tuple[str, ...] = SERIES) -> None:
    """Replace whole fields of the cube at ``path`` with the rows of ``new``.

    Fields absent from ``new`` are untouched.  Only the partitions holding a
    new field are rewritten; within them, old rows of other fields are kept.
    Each partition is spread over 10-degree blocks so a hot series is written
    by many tasks; rows are clustered by cell within each file to keep point
    reads cheap.
    """
    parts = [*series, "period"]
    merge_into(spark, _with_period(new, period), path, parts, [*series, "day"],
               [*parts, "lat", "lon", "day"])
