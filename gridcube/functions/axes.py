"""Places on sorted coordinate axes."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_from(axis: Column, target: Column) -> Column:
    """The place of the first value of an ascending axis that is not below ``target``, by binary search."""
    halvings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(axis) + F.lit(1))).cast("int"))

    def halve(span, _):
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        below = (span["low"] < span["high"]) & (F.get(axis, middle) < target)
        low = F.when(below, middle + 1).otherwise(span["low"])
        return F.struct(low.alias("low"), F.when(below, span["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0).alias("low"), F.size(axis).alias("high"))
    return F.aggregate(halvings, start, halve, lambda span: span["low"])


def nearest_place(axis: Column, target: Column) -> Column:
    """The place of the value of an ascending axis nearest to ``target``; ties go to the larger value."""

    def pick(at):
        above, below = F.get(axis, at), F.get(axis, at - 1)
        return F.when(above.isNull() | (F.abs(below - target) < F.abs(above - target)), at - 1).otherwise(at)

    # an array of one holds the search's result, which is used several times
    return F.get(F.transform(F.array(first_from(axis, target)), pick), F.lit(0))
