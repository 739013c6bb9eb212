"""Scene rasters from tiles: an invented field across a tile edge, with a hole and a damaged tile."""
from datetime import date

from pyspark.sql import functions as F

from gridcube.operators import mosaic, tiles

FIELD = ("gauges", "2023a", "rain", date(2023, 5, 1))
CELL = "dataset string, version string, variable string, day date, lat double, lon double, value float"


def test_tiles_reassemble_across_their_edges(spark):
    # Four tiles meet at (10, 20); the south-west one lacks the column 19.5.
    values = {(10.5, 19.0): 1.0, (10.5, 19.5): 2.0, (10.5, 20.5): 3.0,
              (9.5, 19.0): 4.0, (9.5, 20.5): None, (9.0, 20.5): 6.0, (2.0, 19.0): 7.0}
    cells = spark.createDataFrame([(*FIELD, *at, v) for at, v in values.items()], CELL)
    scenes = spark.createDataFrame([("pass", 19.0, 9.0, 20.5, 10.5), ("sea", 100.0, 0.0, 101.0, 1.0)],
                                   "scene string, west double, south double, east double, north double")
    units = spark.createDataFrame([("gauges", "2023a", "rain", "mm")], "dataset string, version string, variable string, units string")
    rasters = tiles.tile_rasters(cells, units)
    [row] = mosaic.tile_mosaics(rasters, scenes, cells).collect()
    assert (row.scene, row.height, row.width, row.n_diff) == ("pass", 3, 3, 0)
    assert row.lats == [10.5, 9.5, 9.0] and row.lons == [19.0, 19.5, 20.5]
    assert row.pixels == [1.0, 2.0, 3.0, 4.0, None, None, None, None, 6.0]

    lost = rasters.where(F.col("tile_id") != "n10e020")
    [row] = mosaic.tile_mosaics(lost, scenes, cells).collect()
    assert row.n_diff == 1 and row.pixels[2] is None
