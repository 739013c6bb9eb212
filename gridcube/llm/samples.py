"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(id_column: str) -> Column:
    """Whether a row is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def sample_per_class(rows: DataFrame, label: str, most: int, by: str) -> DataFrame:
    """At most so many rows of each label, those with the least hashes of a column.

    A count by label, small as models have few, tells which hashes are small
    enough; only about twice the wanted rows are then ranked, however many there are.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_size"))
    share = F.xxhash64(by) / 2.0**64 + 0.5
    rows = rows.join(F.broadcast(sizes), F.col(label) == F.col("_label")).where(share * F.col("_size") <= 2.0 * most + 100)
    place = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(by), by))
    return rows.withColumn("_place", place).where(F.col("_place") <= most).drop("_place", "_label", "_size")
