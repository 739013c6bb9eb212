"""Scene rasters stitched from published tiles."""
from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.functions.grid import TILE_SIZE
from gridcube.functions.joins import box_bins
from gridcube.operators.normalize import crop_bbox

RASTER_KEY = ["scene", "dataset", "version", "variable", "day"]
MOSAIC = pa.schema([
    ("scene", pa.string()), ("dataset", pa.string()), ("version", pa.string()),
    ("variable", pa.string()), ("day", pa.date32()), ("height", pa.int32()), ("width", pa.int32()),
    ("lats", pa.list_(pa.float64())), ("lons", pa.list_(pa.float64())),
    ("pixels", pa.list_(pa.float32())), ("n_diff", pa.int64())])
MOSAIC_DDL = ("scene string, dataset string, version string, variable string, day date, height int, "
              "width int, lats array<double>, lons array<double>, pixels array<float>, n_diff bigint")


def crop_tiles(tiles: DataFrame, scenes: DataFrame, size: int = TILE_SIZE) -> DataFrame:
    """Each tile raster cut to every scene box that holds one of its pixel centres, edges included.

    Boxes are joined on the tile squares they touch.  Axes are sorted, so the
    rows and columns inside a box are one run each, cut out as slices.
    """
    boxes = box_bins(scenes.select("scene", "west", "south", "east", "north"), size)
    placed = (tiles.withColumn("_by", F.floor(F.get("lats", F.lit(0)) / size).cast("int"))
              .withColumn("_bx", F.floor(F.get("lons", F.lit(0)) / size).cast("int")).join(boxes, ["_by", "_bx"]))
    top = F.size(F.filter("lats", lambda v: v > F.col("north")))
    left = F.size(F.filter("lons", lambda v: v < F.col("west")))
    cut = (placed.withColumn("_top", top).withColumn("_left", left).withColumn("_width", F.size("lons"))
           .withColumn("lats", F.filter("lats", lambda v: v.between(F.col("south"), F.col("north"))))
           .withColumn("lons", F.filter("lons", lambda v: v.between(F.col("west"), F.col("east"))))
           .where((F.size("lats") > 0) & (F.size("lons") > 0)))
    rows = F.sequence(F.col("_top"), F.col("_top") + F.size("lats") - 1)
    pixels = F.flatten(F.transform(rows, lambda y: F.slice(
        "pixels", y * F.col("_width") + F.col("_left") + 1, F.size("lons"))))
    return cut.select(*RASTER_KEY, "lats", "lons", pixels.alias("pixels"))


def stitch(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks (lats, lons, pixels) placed on the axes they share, north row first; NaN where none reaches."""
    lats = np.unique(np.concatenate([b[0] for b in blocks]))[::-1]
    lons = np.unique(np.concatenate([b[1] for b in blocks]))
    raster = np.full((len(lats), len(lons)), np.nan, np.float32)
    for own_lats, own_lons, pixels in blocks:
        rows, columns = np.searchsorted(-lats, -own_lats), np.searchsorted(lons, own_lons)
        raster[np.ix_(rows, columns)] = pixels.reshape(len(own_lats), len(own_lons))
    return lats, lons, raster


def differences(lats: np.ndarray, lons: np.ndarray, raster: np.ndarray, cells: pa.Table) -> int:
    """How many cells (lat, lon, value) the raster doesn't show; what lies outside it reads as no data."""
    lat, lon, value = (cells[name].to_numpy() for name in ("lat", "lon", "value"))
    y = np.minimum(np.searchsorted(-lats, -lat), len(lats) - 1)
    x = np.minimum(np.searchsorted(lons, lon), len(lons) - 1)
    shown = np.where((lats[y] == lat) & (lons[x] == lon), raster[y, x], np.nan)
    return int(((shown != value) & ~(np.isnan(shown) & np.isnan(value))).sum())


def _mosaic(key: tuple[pa.Scalar, ...], tiles: pa.Table, cells: pa.Table) -> pa.Table:
    if not len(tiles):
        return MOSAIC.empty_table()

    def arrays(name):
        return [row.values.to_numpy(zero_copy_only=False) for row in tiles[name]]

    lats, lons, raster = stitch(list(zip(arrays("lats"), arrays("lons"), arrays("pixels"), strict=True)))
    values = [*(k.as_py() for k in key), len(lats), len(lons), lats, lons,
              pa.array(raster.reshape(-1), from_pandas=True), differences(lats, lons, raster, cells)]
    return pa.table([pa.array([v], field.type) if not isinstance(v, pa.Array)
                     else pa.ListArray.from_arrays([0, len(v)], v) for v, field in zip(values, MOSAIC, strict=True)],
                    schema=MOSAIC)


def tile_mosaics(tiles: DataFrame, scenes: DataFrame, cells: DataFrame) -> DataFrame:
    """Published tiles stitched back into one raster for each scene, variable and day.

    ``tiles`` are the stored rasters; ``lats`` run north to south and ``lons``
    west to east over all coordinates that the tiles have in the box, and
    ``pixels`` lie row by row.  ``n_diff`` counts the ``cells`` of the box,
    as delivered, whose value the raster doesn't show: 0 unless tiles are
    lost or damaged.  Only the parts of tiles inside a box are shuffled, and a
    task holds one raster at a time.
    """
    parts = crop_tiles(tiles, scenes).groupBy(*RASTER_KEY)
    names = [*RASTER_KEY, "lat", "lon", "value"]
    # renamed, so that both sides may come from the same table
    held = crop_bbox(cells, scenes).select(*names).toDF(*names).groupBy(*RASTER_KEY)
    return parts.cogroup(held).applyInArrow(_mosaic, MOSAIC_DDL)
