"""End-to-end runs: a second run over the updated state changes nothing."""
import os
import tempfile
from datetime import date, timedelta

from pyspark.sql import functions as F

from gridcube.functions.days import MOST_SPANS, spans_of
from gridcube.operators import cube, tiles
from gridcube.plans import jobs
from gridcube.sources.tables import table

SCENE_CUBE = ("dataset string, version string, scene string, variable string, day date, "
              "lat double, lon double, value float")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _with_request(spark, base):
    """The logged requests plus two made up for the test: reanalysis cubes and
    rainfall tiles over a scene that holds delivered cells, early in 2024."""
    reqs = table(spark, base, "run_requests")
    extra = spark.createDataFrame(
        [(9001, "reanal", "daily-agg", None, ["meseta_alta"], "2024-01-01", "2024-01-20", "cube",
          False, None, "2024-03-01"),
         (9002, "rainsat", "v2.0", ["rain"], ["meseta_alta"], "2024-01-01", "2024-01-20", "tiles",
          False, None, "2024-03-01")],
        "request_id bigint, dataset string, version string, variables array<string>, "
        "scenes array<string>, start_date string, end_date string, output string, "
        "overwrite boolean, lookback_days int, as_of string")
    extra = (extra.withColumn("start_date", F.to_date("start_date"))
             .withColumn("end_date", F.to_date("end_date")).withColumn("as_of", F.to_date("as_of"))
             .withColumn("submitted_at", F.current_timestamp()))
    return reqs.unionByName(extra)


def test_registered_jobs_go_on_where_they_ended(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job in (jobs.build_cubes, jobs.build_tiles):
        job(spark, base).count()
        assert job(spark, base).count() == 0


def test_field_on_another_grid_stays_out_of_the_cube(spark):
    """Three days of an invented series: the second slightly shifted, the third on another grid."""
    days = [date(2023, 5, d) for d in (1, 2, 3)]
    series = ("gauges", "2023a", "valley", "rain")
    lats = ([40.0, 41.0], [40.0, 41.0000001], [40.0, 41.5])
    fields = spark.createDataFrame([(*series, day, lat, -8.0, 1.0) for day, at in zip(days, lats) for lat in at],
                                   "dataset string, version string, scene string, variable string, day date, "
                                   "lat double, lon double, value float")
    grids = cube.field_grids(fields, jobs.SERIES)
    kept = cube.snap_cells(fields, grids, jobs.SERIES).select("day", "lat").collect()
    assert sorted(map(tuple, kept)) == [(day, lat) for day in days[:2] for lat in (40.0, 41.0)]


def test_owed_days_give_the_same_values_as_the_whole_feed(spark, data_root):
    """Two owed days apart from each other, the second one the first of a month."""
    base = os.path.join(data_root, "sf0.001")
    days = [date(2024, 1, 9), date(2024, 2, 1)]
    owed = {name: days for name in ("reanal", "opsan", "hindcast", "rainsat")}
    whole = {name: [date(2024, 1, 1) + timedelta(k) for k in range(60)] for name in owed}
    few, every = (jobs.scene_fields(spark, base, o).where(F.col("day").isin(days)).where("dataset <> 'heatsat'") for o in (owed, whole))
    few = few.cache()
    assert few.select("dataset").distinct().count() == 4 and _same(few, every)


def test_spans_of_days():
    days = [date(2024, 1, 1) + timedelta(k) for k in (0, 1, 2, 5, 6, 9)]
    assert spans_of(days) == [(days[0], days[2]), (days[3], days[4]), (days[5], days[5])]
    alternate = spans_of([date(2024, 1, 1) + timedelta(2 * k) for k in range(400)])
    assert len(alternate) == MOST_SPANS and (alternate[0][0], alternate[-1][1]) == (date(2024, 1, 1), date(2024, 1, 1) + timedelta(798))
