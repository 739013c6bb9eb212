"""Jobs over the hourly feed keep no hash table with an entry for each of its rows."""
import re
from datetime import datetime

import pytest

from gridcube.operators import config, daily, normalize

HOURLY = "variable string, ts timestamp_ntz, lat double, lon double, value float, ingested_at timestamp"
SOURCES = "dataset string, version string, variable string, daily_source string, hourly_source string, hourly_statistic string"
SCENES = "scene string, west double, south double, east double, north double"
VALLEY = ("valley", 5.0, 0.0, 15.0, 5.0)


def daily_stats(hourly):
    sources = hourly.sparkSession.createDataFrame([("gauges", "a", "hot", None, "t", "max")], SOURCES)
    return daily.daily_stats(hourly, config.route_variables(sources))


def cropped(hourly):
    return normalize.crop_bbox(normalize.latest_revision(hourly), hourly.sparkSession.createDataFrame([VALLEY], SCENES))


def scene_values(hourly):
    """As cubes are built: cells of scenes only, but days complete over all cells."""
    scenes = hourly.sparkSession.createDataFrame([VALLEY], SCENES)
    sources = hourly.sparkSession.createDataFrame([("gauges", "a", "hot", None, "t", "max")], SOURCES)
    return daily.daily_stats(normalize.in_some_scene(hourly, scenes), config.route_variables(sources), hourly)


@pytest.mark.parametrize("job", [
    daily_stats,
    daily.daily_max,
    cropped,
    normalize.standardize_hourly,
    daily.daily_mean,
    daily.daily_sum,
    scene_values,
])
def test_rows_are_deduplicated_by_sorting(spark, capsys, job):
    at = datetime(2023, 5, 1)
    job(spark.createDataFrame([("t", at, 1.0, 10.0, 1.0, at)], HOURLY)).explain()
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\], functions", capsys.readouterr().out)
    assert not [k for k in keys if "lat#" in k and "ts#" in k]


def test_revisions_without_a_time_give_way(spark):
    at, later = datetime(2023, 5, 1), datetime(2023, 5, 2)
    rows = [("t", at, 1.0, 10.0, 9.0, None), ("t", at, 1.0, 10.0, 5.0, at), ("t", at, 1.0, 10.0, None, later), ("t", at, 1.0, 10.0, 4.0, later),
            ("t", at, 2.0, 10.0, 9.0, None), ("t", at, 3.0, 10.0, 9.0, at), ("t", at, 3.0, 10.0, None, later)]
    found = normalize.standardize_hourly(spark.createDataFrame(rows, HOURLY)).collect()
    assert {r.lat: r.value for r in found} == {1.0: 4.0, 2.0: None, 3.0: None}
