"""Longitude convention and box predicates."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_lon(lon: Column) -> Column:
    """Map 0..360 longitudes to [-180, 180).

    180 becomes -180; longitudes already in range keep their exact bits, since
    they pass through untouched.
    """
    return F.when(lon >= 180, lon - 360).otherwise(lon)


def centre_in_box(lat: Column, lon: Column, box_prefix: str = "") -> Column:
    """A cell belongs to a box when its centre lies inside it, edges included."""
    p = box_prefix
    return (lat.between(F.col(p + "south"), F.col(p + "north"))
            & lon.between(F.col(p + "west"), F.col(p + "east")))


def footprint_overlaps(lat: Column, lon: Column, half: float, slack: float = 1e-9,
                       box_prefix: str = "") -> Column:
    """A cell of half-size ``half`` overlaps a box with positive area.

    Edges that merely touch do not count; ``slack`` absorbs float noise in
    coordinates such as 0.05-degree cell centres.
    """
    p = box_prefix
    return ((F.col(p + "north") - (lat - half) > slack)
            & ((lat + half) - F.col(p + "south") > slack)
            & (F.col(p + "east") - (lon - half) > slack)
            & ((lon + half) - F.col(p + "west") > slack))
