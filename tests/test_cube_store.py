"""Cube writes over a month's end, and what may be written; all rows are made up here."""
import datetime as dt
import os
import tempfile

import pytest

from gridcube.operators import config, cube
from gridcube.sources import cube_store

SCHEMA = ("dataset string, version string, variable string, day date, lat double, lon double, "
          "value float")
JAN30, JAN31, FEB1 = dt.date(2023, 1, 30), dt.date(2023, 1, 31), dt.date(2023, 2, 1)
COAST, HILL, PLAIN = (41.5, -8.5), (41.5, -7.25), (40.0, -7.25)


def rain(spark, *cells, version="2023a"):
    rows = [("gauges", version, "rain", day, *place, value) for day, place, value in cells]
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, path):
    return sorted((r.version, r.day, r.lat, r.lon, r.value)
                  for r in cube_store.read_cube(spark, path, SCHEMA).collect())


@pytest.fixture()
def path():
    return os.path.join(tempfile.mkdtemp(prefix="gridcube-cube-"), "cube")


def test_correction_replaces_one_day_and_nothing_else(spark, path):
    first = rain(spark, (JAN30, COAST, 4.0), (JAN31, COAST, 9.5), (JAN31, HILL, 12.0), (FEB1, HILL, 0.0))
    cube_store.upsert_fields(spark, first, path)
    cube_store.upsert_fields(spark, rain(spark, (JAN31, HILL, 7.0), version="2023b"), path)
    correction = rain(spark, (JAN31, COAST, 8.0))
    want = [("2023a", JAN30, *COAST, 4.0), ("2023a", JAN31, *COAST, 8.0), ("2023a", FEB1, *HILL, 0.0),
            ("2023b", JAN31, *HILL, 7.0)]
    for _ in range(2):
        cube_store.upsert_fields(spark, correction, path)
        assert stored(spark, path) == want


def test_late_february_before_january(spark, path):
    cube_store.upsert_fields(spark, rain(spark, (FEB1, PLAIN, 3.0)), path)
    cube_store.upsert_fields(spark, rain(spark, (JAN30, PLAIN, 1.0)), path)
    assert stored(spark, path) == [("2023a", JAN30, *PLAIN, 1.0), ("2023a", FEB1, *PLAIN, 3.0)]


def test_field_from_another_grid_is_rejected(spark):
    moved = (COAST[0] + 2e-7, COAST[1])
    fields = rain(spark, (JAN30, COAST, 1.0), (JAN30, PLAIN, 1.0), (JAN31, moved, 2.0), (JAN31, PLAIN, 2.0),
                  (FEB1, (38.0, -8.5), 3.0), (FEB1, (37.0, -7.25), 3.0))
    assert {r.day: r.aligned for r in cube.align_grid(fields).collect()} == {JAN30: True, JAN31: True, FEB1: False}
    kept = {(r.day, r.lat) for r in cube.snap_cells(fields, cube.field_grids(fields)).collect()}
    assert kept == {(JAN30, 41.5), (JAN30, 40.0), (JAN31, 41.5), (JAN31, 40.0)}


def test_only_declared_variables_may_be_written(spark):
    variables = "dataset string, version string, variable string, units string"
    declared = spark.createDataFrame([("gauges", "2023a", "snow", "cm")], variables)
    fields = rain(spark, (JAN30, COAST, 1.0))
    with pytest.raises(ValueError):
        config.require_declared(fields, declared)
    more = config.add_variables(declared, spark.createDataFrame([("gauges", "2023a", "rain", "mm")], variables))
    config.require_declared(fields, more.drop("added"))
