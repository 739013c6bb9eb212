"""Box joins as equi-joins on the squares that boxes touch."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def box_bins(boxes: DataFrame, bin_deg: float, margin: float = 0.0) -> DataFrame:
    """Explode each box into the ``bin_deg`` squares it touches.

    Adds ``_by`` and ``_bx``: the integer bin of every square that a box grown by
    ``margin`` degrees overlaps, edges included.  Joined on those columns with
    points binned by :func:`point_bin`, a range join becomes an equi-join: each
    point meets only the boxes of its own bin, never every box.
    """
    lo_y = F.floor((F.col("south") - margin) / bin_deg).cast("int")
    hi_y = F.floor((F.col("north") + margin) / bin_deg).cast("int")
    lo_x = F.floor((F.col("west") - margin) / bin_deg).cast("int")
    hi_x = F.floor((F.col("east") + margin) / bin_deg).cast("int")
    return (boxes
            .withColumn("_by", F.explode(F.when(lo_y <= hi_y, F.sequence(lo_y, hi_y))))
            .withColumn("_bx", F.explode(F.when(lo_x <= hi_x, F.sequence(lo_x, hi_x)))))


def point_bin(lat: Column, lon: Column, bin_deg: float) -> list[Column]:
    """The bin columns ``_by``, ``_bx`` of a point for :func:`box_bins`."""
    return [F.floor(lat / bin_deg).cast("int").alias("_by"),
            F.floor(lon / bin_deg).cast("int").alias("_bx")]


def join_boxes(cells: DataFrame, boxes: DataFrame, lat: str, lon: str,
               inside: Column, bin_deg: float = 1.0, margin: float = 0.0) -> DataFrame:
    """Every (cell, box) pair for which ``inside`` holds.

    ``inside`` may only be true when the point (``lat``, ``lon``) lies within
    ``margin`` degrees of the box.  The boxes are exploded into bins and the
    cells joined to them on bin; the exact predicate then filters candidates.
    """
    binned = box_bins(boxes, bin_deg, margin)
    keyed = cells.select("*", *point_bin(F.col(lat), F.col(lon), bin_deg))
    return keyed.join(binned, ["_by", "_bx"]).where(inside).drop("_by", "_bx")


def keep_in_boxes(cells: DataFrame, boxes: DataFrame, lat: str, lon: str,
                  inside: Column, bin_deg: float = 1.0, margin: float = 0.0) -> DataFrame:
    """The cells for which ``inside`` holds with at least one box, each once.

    Needs no shuffle of the cells while the boxes stay below Spark's broadcast
    threshold, so it can cut a global field down before any grouping.
    """
    binned = box_bins(boxes, bin_deg, margin).withColumnsRenamed({"_by": "_box_y", "_bx": "_box_x"})
    keyed = cells.select("*", *point_bin(F.col(lat), F.col(lon), bin_deg))
    same_bin = (F.col("_by") == F.col("_box_y")) & (F.col("_bx") == F.col("_box_x"))
    return keyed.join(binned, same_bin & inside, "left_semi").drop("_by", "_bx")
