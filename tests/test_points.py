"""Point histories: a small invented cube, and the archive's rainfall."""
import os
from datetime import date

from gridcube.operators import blocks
from gridcube.plans import cube as plans

DAY1, DAY2, DAY3 = (date(2023, 5, d) for d in (1, 2, 3))


def test_history_takes_the_nearest_cell_of_each_scene(spark):
    series = ("valley", "gauges", "2023a", "rain")
    stored = spark.createDataFrame(
        [(*series, DAY1, 40.0, -8.0, 1.0), (*series, DAY1, 41.0, -8.0, 2.0), (*series, DAY3, 41.0, -8.0, 5.0)],
        "scene string, dataset string, version string, variable string, day date, lat double, lon double, value float")
    scenes = spark.createDataFrame([("valley", -9.0, 39.0, -7.0, 42.0), ("far", 10.0, 0.0, 11.0, 1.0)],
                                   "scene string, west double, south double, east double, north double")
    # The first point lies half way between two latitudes, the second in no scene.
    points = spark.createDataFrame([(1, 40.5, -7.0), (2, 0.0, 0.0)], "point_id bigint, lat double, lon double")
    starts = spark.createDataFrame([("gauges", "2023a", date(2022, 1, 1))], "dataset string, version string, start_date date")
    rows = blocks.point_history(points, scenes, blocks.cut_blocks(stored, starts)).orderBy("day").collect()
    assert [(r.point_id, r.day, r.lat, r.value) for r in rows] == [
        (1, DAY1, 41.0, 2.0), (1, DAY2, 41.0, None), (1, DAY3, 41.0, 5.0)]


def test_history_agrees_with_the_series_of_the_delivered_grid(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rain = "dataset = 'rainsat' and version = 'v2.0' and variable = 'rain'"
    history = plans.cube_point_history(spark, base).where(rain).select("point_id", "day", "lat", "lon", "value")
    both = history.alias("h").join(plans.point_series(spark, base).alias("s"), ["point_id", "day", "lat", "lon"])
    rows = both.select("h.value", "s.value").collect()
    assert rows and all(a == b for a, b in rows)
