"""Day windows, completeness and no-data rules on hand-made hourly rows."""
import datetime as dt

from pyspark.sql import functions as F

from gridcube.operators import daily, normalize

SCHEMA = "variable string, ts timestamp_ntz, lat double, lon double, value float, ingested_at timestamp"
T0 = dt.datetime(2024, 2, 28)
LOADED = dt.datetime(2024, 3, 10)


def hours(start, n, cell=(1.0, 359.75), value=1.0, variable="v"):
    return [(variable, start + dt.timedelta(hours=h), cell[0], cell[1], value, LOADED) for h in range(n)]


def test_incomplete_day_is_dropped_and_repeats_count_once(spark):
    rows = hours(T0, 23) + hours(T0, 5)
    df = spark.createDataFrame(rows, SCHEMA)
    assert daily.daily_mean(df).count() == 0


def test_empty_cell_keeps_the_day_and_sums_to_null(spark):
    rows = hours(T0, 24) + hours(T0, 24, cell=(2.0, 10.0), value=float("nan"))
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.lat: r.value for r in daily.daily_max(df).collect()}
    assert out == {1.0: 1.0, 2.0: None}
    sums = {(r.day, r.lat): r.value for r in daily.daily_sum(df).collect()}
    assert all(v is None for (d, lat), v in sums.items() if lat == 2.0)


def test_latest_revision_wins_and_longitudes_wrap(spark):
    late = LOADED + dt.timedelta(days=1)
    rows = [("v", T0, 1.0, 180.0, 5.0, LOADED), ("v", T0, 1.0, 180.0, 7.0, late),
            ("v", T0, 1.0, 179.75, 2.0, LOADED), ("v", T0, 1.0, 179.75, 3.0, LOADED),
            ("v", T0, 1.0, 10.0, float("inf"), LOADED), ("v", T0, 1.0, 10.0, None, LOADED)]
    out = {r.lon: r.value for r in normalize.standardize_hourly(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {-180.0: 7.0, 179.75: 3.0, 10.0: None}


def test_negative_radiation_counts_as_zero(spark):
    rows = [(dt.date(2024, 1, d), 0.0, 0.0, v) for d, v in [(1, 3.6e6), (2, -1e5), (3, None)]]
    df = spark.createDataFrame(rows, "day date, lat double, lon double, value double")
    r = daily.monthly_irradiation(df).first()
    assert r.kwh_m2 == 1.0 and r.n_days == 2


def test_sentinel_is_compared_as_float32(spark):
    ds = spark.createDataFrame([("d", "v", -9999.0)], "dataset string, version string, nodata double")
    rows = [("d", "v", "x", dt.date(2024, 1, 1), 0.0, 0.0, -9999.0, None),
            ("d", "v", "x", dt.date(2024, 1, 1), 0.0, 0.05, 1.5, -1.0),
            ("d", "w", "x", dt.date(2024, 1, 1), 0.0, 0.1, -1.0, -1.0)]
    g = spark.createDataFrame(rows, "dataset string, version string, variable string, day date, "
                                    "lat double, lon double, value float, nodata double")
    out = {r.lon: r.value for r in normalize.mask_nodata(g, ds).collect()}
    assert out == {0.0: None, 0.05: 1.5, 0.1: None}


def test_cleaning_report_separates_repeats_from_revisions(spark):
    later = LOADED + dt.timedelta(days=2)
    rows = [("v", T0, 1.0, 1.0, 1.0, LOADED), ("v", T0, 1.0, 1.0, 1.0, LOADED),
            ("v", T0, 1.0, 1.0, 2.0, later), ("v", T0, 2.0, 1.0, None, LOADED),
            ("v", T0, 2.0, 1.0, None, LOADED)]
    r = normalize.hourly_cleaning_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert (r.rows_read, r.rows_kept, r.repeats_dropped, r.revisions_dropped) == (5, 2, 2, 1)
