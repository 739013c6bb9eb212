"""Rain reports and the monthly backfill on small invented series with values worked out by hand."""
from datetime import date, timedelta

from gridcube.operators import audit, rain
from gridcube.plans import backfill
from gridcube.sources.workdir import fresh_dir


def _series(spark, first, values, where="lat double, lon double", at=(1.0, 2.0)):
    rows = [("v1", "rain", *at, first + timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"version string, variable string, {where}, day date, value float")


def test_monthly_extremes(spark):
    # 29 January to 8 February; the sixth day has no value
    cells = _series(spark, date(2023, 1, 29), [0.0, 0.5, 12.0, 0.0, 3.0, None, 0.0, 0.2, 0.0, 1.0, 4.0])
    found = {r["month"]: r for r in rain.monthly_extremes(cells).collect()}
    january, february = found[date(2023, 1, 1)], found[date(2023, 2, 1)]
    assert (january["total_mm"], january["wet_days"], january["heavy_days"]) == (12.5, 1, 1)
    assert (january["max_5day_mm"], january["longest_dry"]) == (None, 2)
    # the five days to 2 February began in January and beat the five to 8 February
    assert (february["max_5day_mm"], february["max_1day_mm"], february["longest_dry"]) == (15.5, 4.0, 3)


def test_drought_spells_end_at_a_day_without_a_total(spark):
    values = [1.0, 1.0, 1.0, 9.0, 0.0, 0.0, 0.0, 2.0, None, 0.0, 0.0, 0.0]
    points = _series(spark, date(2023, 6, 1), values, "point_id long", (7,))
    found = sorted(rain.drought_triggers(points, days=3, below_mm=4.0).collect(), key=lambda r: r["start_day"])
    assert [(r["start_day"].day, r["end_day"].day, r["n_days"], r["lowest_mm"]) for r in found] == [
        (3, 3, 1, 3.0), (7, 8, 2, 0.0), (12, 12, 1, 0.0)]


def test_products_compared_on_shared_squares(spark):
    # two satellite cells in the square around (0.25, 179.9 + 0.1); one on its southern edge, one on its northern
    days = [date(2023, 3, d) for d in (1, 2, 3)]
    satellite = spark.createDataFrame(
        [("v1", "rain", lat, 179.9, day, v) for day, values in zip(days, ([1.0, 3.0, 50.0], [4.0, 4.0, 50.0], [None, None, 50.0]))
         for lat, v in zip((0.125, 0.3, 0.375), values)],
        "version string, variable string, lat double, lon double, day date, value float")
    reanalysis = spark.createDataFrame([(0.25, -180.0, day, v) for day, v in zip(days, (3.0, 7.0, 9.0))],
                                       "lat double, lon double, day date, value double")
    (row,) = rain.compare_products(satellite, reanalysis).collect()
    assert (row["n_days"], row["satellite_mm"], row["reanalysis_mm"], row["bias_mm"]) == (2, 3.0, 5.0, 2.0)
    assert abs(row["rmse_mm"] - 5**0.5) < 1e-9 and abs(row["correlation"] - 1) < 1e-9


def test_cube_and_ledger_disagree(spark):
    series = ("d", "1", "valley", "rain")
    day = [date(2023, 1, k) for k in range(1, 7)]
    stored = spark.createDataFrame([(*series, day[k]) for k in (0, 1, 2, 4)], "dataset string, version string, scene string, variable string, day date")
    merged = spark.createDataFrame([(*series, day[0], "written"), (*series, day[2], "missing"), (*series, day[3], "written"),
                                    (*series, day[4], "written"), (*series, day[5], "written")], stored.schema.add("state", "string"))
    found = {r["day"].day: r["finding"] for r in audit.cube_findings(stored, merged).collect()}
    assert found == {2: "unrecorded", 3: "wrongly_missing", 4: "lost"}


def test_backfill_retries_only_what_failed(spark):
    # three days of an invented variable: delivered, absent, and delivered on another grid
    days = [date(2023, 5, d) for d in (1, 2, 3)]
    fields = spark.createDataFrame([("valley", "d", "1", "rain", days[0], 40.0, 1.0, 2.5)],
                                   "scene string, dataset string, version string, variable string, day date, lat double, lon double, value float")
    grids = spark.createDataFrame([("d", "1", "raw", days[0], True), ("d", "1", "raw", days[2], False)],
                                  "dataset string, version string, variable string, day date, aligned boolean")
    outputs = spark.createDataFrame([("d", "1", "raw", "rain")], "dataset string, version string, _source string, variable string")
    owed = backfill.owed_days(fields, grids, outputs)
    folder = fresh_dir(spark, "backfill-test")
    for pass_no in (1, 2):
        backfill.backfill_month(owed, fields, date(2023, 5, 1), pass_no, folder)
    rows = backfill.recorded(spark, f"{folder}/reports", backfill.REPORT).orderBy("pass_no").collect()
    assert [tuple(r)[6:] for r in rows] == [(3, 1, 1, 1), (1, 0, 0, 1)]
    assert spark.read.parquet(f"{folder}/cube").count() == 1
    assert spark.read.parquet(f"{folder}/ledger").count() == 2
