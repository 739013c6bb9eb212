"""Tiles of invented fields with hand-made expected values."""
from datetime import date, datetime

from gridcube.operators import tiles

CELLS = "dataset string, version string, variable string, day date, lat double, lon double, value float"
FIELD = ("made", "v1", "rain", date(2024, 1, 1))


def test_full_tile_raster_with_a_missing_cell(spark):
    # 200 x 200 cells of 0.05 degrees, one of them not delivered
    rows = [(*FIELD, round(0.025 + 0.05 * i, 3), round(10.025 + 0.05 * j, 3), float(i * 200 + j))
            for i in range(200) for j in range(200) if (i, j) != (199, 1)]
    units = spark.createDataFrame([("made", "v1", "rain", "mm")],
                                  "dataset string, version string, variable string, units string")
    (raster,) = tiles.tile_rasters(spark.createDataFrame(rows, CELLS), units).collect()
    assert (raster["height"], raster["width"], raster["units"]) == (200, 200, "mm")
    assert len(raster["pixels"]) == 40_000
    assert raster["pixels"][:3] == [199 * 200.0, None, 199 * 200 + 2.0]
    assert raster["pixels"][-1] == 199.0
    assert raster["lats"][0] > raster["lats"][-1] and raster["lons"][0] < raster["lons"][-1]


def test_cells_off_the_lattice_keep_their_tile(spark):
    cells = spark.createDataFrame([(*FIELD, 0.25, 0.25, 1.0)], CELLS)
    padded = tiles.pad_tiles(cells)
    assert padded.count() == 40_000 and padded.where("value is not null").count() == 0
    assert tiles.overviews(cells).count() == 100 ** 2 + 50 ** 2 + 25 ** 2


def test_undated_objects_are_no_tiles(spark):
    keys = ["made/v1/rain/n00e000/made_rain_n00e000.tif",
            "made/v1/rain/n00e000/made_rain_20240101_n00e000.tif"]
    objects = spark.createDataFrame([(k, 5, datetime(2024, 1, 2)) for k in keys],
                                    "object_key string, size_bytes long, last_modified timestamp")
    assert [r["day"] for r in tiles.archive_inventory(objects).collect()] == [date(2024, 1, 1)]
