"""Scene boxes: centre rule, footprint rule and boxes across longitude 0."""
from gridcube.operators import normalize

BOX = "scene string, west double, south double, east double, north double"
CELL = "lat double, lon double"


def test_box_across_longitude_zero_on_0_360_data(spark):
    scenes = spark.createDataFrame([("gulf", -8.5, -3.0, 9.0, 11.0)], BOX)
    cells = spark.createDataFrame([(0.0, 359.75), (0.0, 0.25), (0.0, 351.5), (0.0, 351.25),
                                   (0.0, 180.0)], CELL)
    got = {r.lon for r in normalize.crop_bbox(cells, scenes).collect()}
    assert got == {359.75, 0.25, 351.5}


def test_centre_on_an_edge_belongs_to_every_box_it_touches(spark):
    scenes = spark.createDataFrame([("a", -10.0, -10.0, 0.0, 0.0), ("b", 0.0, 0.0, 10.0, 10.0)], BOX)
    cells = spark.createDataFrame([(0.0, 0.0), (-0.025, -0.025)], CELL)
    got = sorted((r.lat, r.scene) for r in normalize.crop_bbox(cells, scenes).collect())
    assert got == [(-0.025, "a"), (0.0, "a"), (0.0, "b")]


def test_footprint_touching_an_edge_does_not_overlap(spark):
    scenes = spark.createDataFrame([("box", -71.0, -12.0, -70.0, -11.0)], BOX)
    cells = spark.createDataFrame([(-11.975, -70.975), (-10.975, -70.5), (-11.025, -69.975),
                                   (-12.025, -70.5), (-12.02, -70.5)], CELL)
    got = sorted(r.lat for r in normalize.clip_footprint(cells, scenes).collect())
    assert got == [-12.02, -11.975]
