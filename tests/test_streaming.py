"""The hourly stream, split into files and restarted, equals the batch result."""
import os
import tempfile
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridcube.operators.config import route_variables
from gridcube.operators.daily import daily_stats
from gridcube.plans import streams
from gridcube.sources import cube_store
from gridcube.streaming.hourly import CUBE_SCHEMA, hourly_stream, run_hourly_load


def test_restarted_stream_equals_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    hourly = spark.read.parquet(f"{base}/hourly_fields.parquet")
    routes = route_variables(spark.read.parquet(f"{base}/dataset_variables.parquet"))
    work = tempfile.mkdtemp(prefix="gridcube-stream-")
    feed = f"{work}/feed"
    # Files arrive roughly in time order: one per ten days of ingestion, the
    # latest rows in a file of their own, and one file delivered twice.
    parts = hourly.withColumn("_part", F.floor(F.datediff(F.to_date("ingested_at"),
                                                          F.lit("2024-01-01")) / 10))
    names = sorted(r._part for r in parts.select("_part").distinct().collect())
    for i, p in enumerate(names):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{feed}/f{i:03d}")
    parts.where(F.col("_part") == names[0]).drop("_part").coalesce(1).write.parquet(f"{feed}/f999")
    paths = {n: f"{work}/{n}" for n in ("landed", "cube", "checkpoint")}
    schema = hourly.schema
    first = hourly_stream(spark, f"{feed}/f00[0-1]", None, schema, max_files=1)
    run_hourly_load(spark, first, routes, paths)
    rest = hourly_stream(spark, f"{feed}/f*", None, schema, max_files=2)
    run_hourly_load(spark, rest, routes, dict(paths, checkpoint=f"{work}/checkpoint2"))
    got = cube_store.read_cube(spark, paths["cube"], CUBE_SCHEMA)
    want = daily_stats(hourly, routes)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rerun_on_the_same_checkpoint_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    hourly = spark.read.parquet(f"{base}/hourly_fields.parquet")
    routes = route_variables(spark.read.parquet(f"{base}/dataset_variables.parquet"))
    work = tempfile.mkdtemp(prefix="gridcube-stream-")
    paths = {n: f"{work}/{n}" for n in ("landed", "cube", "checkpoint")}
    stream = hourly_stream(spark, base, "hourly_fields.parquet", hourly.schema)
    run_hourly_load(spark, stream, routes, paths)
    before = cube_store.read_cube(spark, paths["cube"], CUBE_SCHEMA).collect()
    run_hourly_load(spark, hourly_stream(spark, base, "hourly_fields.parquet", hourly.schema),
                    routes, paths)
    after = cube_store.read_cube(spark, paths["cube"], CUBE_SCHEMA).collect()
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)


def invented_archive(folder, spark, parts):
    """A feed of two cells and 25 hours, as one file or as a folder with so many part files."""
    start = datetime(2023, 5, 1)
    hours = [("t", start + timedelta(hours=h), 1.0, lon, float(h), start) for h in range(25) for lon in (350.0, 10.0)]
    feed = pa.Table.from_pylist([dict(zip(("variable", "ts", "lat", "lon", "value", "ingested_at"), row)) for row in hours],
                                pa.schema([("variable", pa.string()), ("ts", pa.timestamp("us")), ("lat", pa.float64()), ("lon", pa.float64()),
                                           ("value", pa.float32()), ("ingested_at", pa.timestamp("us", "UTC"))]))
    if parts == 1:
        pq.write_table(feed, folder / "hourly_fields.parquet")
    else:
        (folder / "hourly_fields.parquet").mkdir()
        for i in range(parts):
            pq.write_table(feed.take(list(range(i, len(feed), parts))), folder / "hourly_fields.parquet" / f"part-{i}.parquet")
    pq.write_table(feed, folder / "another_feed.parquet")
    (spark.createDataFrame([("reanal", "daily-agg", "hot", None, "t", "max")],
                           "dataset string, version string, variable string, daily_source string, hourly_source string, hourly_statistic string")
     .write.parquet(f"{folder}/dataset_variables.parquet"))
    (spark.createDataFrame([("west", -20.0, 0.0, 0.0, 2.0)], "scene string, west double, south double, east double, north double")
     .write.parquet(f"{folder}/scenes.parquet"))
    return str(folder)


@pytest.mark.parametrize("parts", [1, 3])
def test_daily_stream_reads_a_file_or_a_folder(spark, tmp_path, parts):
    found = streams.stream_daily(spark, invented_archive(tmp_path, spark, parts))
    assert sorted(map(tuple, found.collect())) == [("reanal", "daily-agg", "hot", date(2023, 5, 1), 1.0, lon, 23.0) for lon in (-10.0, 10.0)]


@pytest.mark.parametrize("parts", [1, 3])
def test_ingest_reads_a_file_or_a_folder(spark, tmp_path, parts):
    found = streams.stream_ingest(spark, invented_archive(tmp_path, spark, parts))
    assert list(map(tuple, found.collect())) == [("west", "hot", date(2023, 5, 1), 1.0, -10.0, 23.0)]
