"""Blocks of a small invented cube: four years at cells that lie far apart on the axes."""
from datetime import date, timedelta

from pyspark.sql import functions as F

from gridcube.functions.axes import first_from
from gridcube.operators import blocks

SERIES = ("valley", "gauges", "2023a", "rain")
START = date(2001, 1, 1)


def cube(spark):
    # 130 latitudes make two rows of blocks; one cell in each has a value every 100 days, the others only on the first day.
    rows = [(*SERIES, START, 60.0 - y, 5.0, 0.0) for y in range(130)]
    rows += [(*SERIES, START + timedelta(days=100 * k), lat, 5.0, float(k)) for k in range(1, 15) for lat in (60.0, -69.0)]
    return spark.createDataFrame(
        rows, "scene string, dataset string, version string, variable string, day date, lat double, lon double, value float")


def test_blocks_are_dense_and_a_point_reads_one_file_a_year(spark, tmp_path):
    starts = spark.createDataFrame([("gauges", "2023a", START)], "dataset string, version string, start_date date")
    path = str(tmp_path / "blocks")
    blocks.write_blocks(blocks.cut_blocks(cube(spark), starts), path)
    blocks.write_blocks(blocks.cut_blocks(cube(spark), starts), path)  # again: nothing changes
    stored = blocks.read_blocks(spark, path)
    found = {(r.block_t, r.block_y): r for r in stored.collect()}
    assert stored.count() == len(found) == 8
    south = found[0, 1]
    assert (south.first_day, south.n_days, south.lats, south.lons) == (START, 301, [-68.0, -69.0], [5.0])
    assert len(south.values) == 602 and south.values[:2] == [0.0, 0.0]
    assert south.values[200:204] == [None, 1.0, None, None] and south.values[-1] == 3.0
    later = found[1, 0]
    assert (later.first_day, later.n_days, len(later.lats)) == (START + timedelta(days=400), 301, 128)

    series = stored.where("scene = 'valley' and variable = 'rain' and block_y = 1 and block_x = 0 and block_t = 2")
    assert len(series.collect()) == 1
    plan = series._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    assert plan.collectLeaves().head().metrics().apply("numFiles").value() == 1


def test_search_on_an_axis(spark):
    targets = [(-1.0, 0), (0.0, 0), (0.5, 1), (4.0, 3), (4.1, 4)]
    axis = F.array(*map(F.lit, [0.0, 1.0, 2.5, 4.0]))
    got = spark.createDataFrame(targets, "t double, place int").withColumn("got", first_from(axis, F.col("t")))
    assert got.where("got <> place").count() == 0
