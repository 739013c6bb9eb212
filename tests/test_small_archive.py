"""Plans, ledgers and reports of a small invented archive, with every expected value worked out by hand."""
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridcube.operators import audit, daily, fetch, ledger, normalize, tiles

AS_OF = date(2023, 5, 10)  # gauges lag two days, so they are published up to May 8th
LEDGER = "dataset string, version string, scene string, variable string, day date, state string"


def may(d):
    return date(2023, 5, d)


def jan(d):
    return date(2023, 1, d)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def archive(spark):
    datasets = spark.createDataFrame(
        [("gauges", "a", date(2023, 1, 1), None, 2, "http_tiff"), ("model", "m", date(2020, 1, 1), jan(31), 0, "model_archive")],
        "dataset string, version string, start_date date, end_date date, lag_days int, source string")
    variables = spark.createDataFrame([("gauges", "a", "rain", "mm"), ("gauges", "a", "snow", "cm"), ("model", "m", "wind", "m s-1")],
                                      "dataset string, version string, variable string, units string")
    scenes = spark.createDataFrame(
        [("valley", 1, "country", 0.5, 0.0, 12.0, 8.0), ("hill", 2, "region", 30.0, 0.0, 31.0, 1.0),
         ("plain", 3, "region", 50.0, 0.0, 51.0, 1.0), ("sea", 4, "index", 100.0, -5.0, 101.0, -4.0)],
        "scene string, scene_id int, kind string, west double, south double, east double, north double")
    return datasets, variables, scenes


@pytest.fixture(scope="module")
def logged(spark):
    rain = ("gauges", "a", "valley", "rain")
    return spark.createDataFrame([(*rain, jan(2), "written"), (*rain, jan(3), "missing"), (*rain, may(7), "missing"), (*rain, may(8), "written")], LEDGER)


@pytest.fixture(scope="module")
def published(spark):
    tile = "dataset string, version string, variable string, day date, tile_id string"
    return (spark.createDataFrame([("gauges", "a", "rain", jan(1), "n00e000")], tile),
            spark.createDataFrame([("gauges", "a", "rain", jan(2), "n00e010\n")], tile))


@pytest.fixture(scope="module")
def merged(spark):
    def series(scene, variable, *days):
        return [("gauges", "a", scene, variable, day, "written") for day in days]

    # A gap and four days late; three days late; exactly 90 days late; 91 days late; nothing but an absent day.
    found = [*series("valley", "rain", may(1), may(2), may(4)), *series("valley", "snow", may(5)), *series("hill", "rain", date(2023, 2, 7)),
             *series("hill", "snow", date(2023, 2, 6)), ("gauges", "a", "plain", "rain", may(1), "missing")]
    return spark.createDataFrame(found, LEDGER)


def test_findings_at_their_limits(merged, archive):
    found = audit.health_findings(merged, archive[0], AS_OF).select("scene", "variable", "finding", "n", "repair_start", "repair_end")
    assert rows(found) == [
        ("hill", "rain", "late", 90, date(2023, 2, 8), None), ("hill", "snow", "incomplete", 91, date(2023, 2, 7), None),
        ("plain", "rain", "no_data", 0, None, None), ("valley", "rain", "gaps", 1, may(3), may(3)),
        ("valley", "rain", "late", 4, may(5), None), ("valley", "snow", "healthy", 0, None, None)]


def test_status_and_catalog(spark, merged, archive):
    datasets, variables, scenes = archive
    variables = variables.where("dataset = 'gauges'")
    status = audit.scene_status(merged, merged, datasets, variables, scenes, AS_OF)
    assert rows(status.select("scene", "variable", "status")) == [
        ("hill", "rain", "ok"), ("hill", "snow", "partial"), ("plain", "rain", "empty"), ("plain", "snow", "empty"),
        ("sea", "rain", "na"), ("sea", "snow", "na"), ("valley", "rain", "partial"), ("valley", "snow", "ok")]
    rollup = audit.catalog_rollup(status).select("variable", "n_ok", "n_partial", "n_empty", "first_day", "last_day", "label")
    assert rows(rollup) == [("rain", 1, 1, 1, date(2023, 2, 7), may(4), "in_progress"), ("snow", 1, 1, 1, date(2023, 2, 6), may(5), "in_progress")]
    resolution = spark.createDataFrame([("gauges", "a", 0.05)], "dataset string, version string, resolution_deg double")
    table = audit.catalog_table(merged, datasets, variables, scenes, resolution, AS_OF).where("scene = 'valley'").drop("dataset", "version")
    assert rows(table) == [("rain", "mm", "valley", "0.5,0.0,12.0,8.0", 0.05, may(1), may(4), 3, 1, "partial"),
                           ("snow", "cm", "valley", "0.5,0.0,12.0,8.0", 0.05, may(5), may(5), 1, 0, "complete")]
    assert rows(audit.dataset_summary(merged)) == [("gauges", "a", date(2023, 2, 6), may(5), ["rain", "snow"], 2)]


def test_gaps_as_text(spark):
    days = [("gauges", "a", "valley", "rain", may(d), "written") for d in (1, 3, 6, 8, 10)]
    [row] = ledger.gap_ranges(spark.createDataFrame(days, LEDGER)).collect()
    assert (row.n_runs, row.ranges) == (4, "2023-05-02, 2023-05-04 → 2023-05-05, 2023-05-07…")


def test_attempts_decide_outcomes_and_the_ledger(spark):
    def attempt(n, key, outcome, *days, error=None):
        return (n, "valley", f"gauges:rain:{key}", "gauges", "a", "rain", list(days), outcome, error, datetime(2023, 5, 9, n), datetime(2023, 5, 9, n, 30))

    log = spark.createDataFrame(
        [attempt(1, "1", "error", may(1), error="timeout"), attempt(2, "1", "ok", may(1), may(1)), attempt(3, "2", "missing", may(2), may(1)),
         attempt(4, "3", "ok", may(3)), attempt(5, "3", "error", may(3), error="refused"), attempt(6, "0", "error", may(4), error="broken")],
        "attempt_id int, scene string, granule_key string, dataset string, version string, variable string, dates array<date>, "
        "outcome string, error string, started_at timestamp, finished_at timestamp")
    assert rows(fetch.ingest_outcomes(log).drop("scene")) == [
        ("gauges:rain:0", "error", 1, 1, "broken"), ("gauges:rain:1", "ok", 2, 1, None), ("gauges:rain:2", "missing", 1, 2, None),
        ("gauges:rain:3", "error", 2, 1, "refused")]
    [run] = fetch.run_summary(log).collect()
    assert (run.n_ok, run.n_missing, run.n_failed, run.days_written, run.days_missing, run.errors) == (1, 1, 2, 1, 2, ["broken", "refused"])
    assert (run.started, run.finished) == (datetime(2023, 5, 9, 1), datetime(2023, 5, 9, 6, 30))
    delta = ledger.ledger_delta(fetch.deciding_attempts(log))
    assert rows(delta.select("day", "state")) == [(may(1), "written"), (may(2), "missing")]
    first = fetch.preview_errors(log, 2).select("rank", "attempt_id", "n_more")
    assert rows(first) == [(1, 1, 1), (2, 5, 1)]


def test_model_cycles(spark):
    def step(product, hour, step_h, value, day=1):
        return (product, "wind", datetime(2023, 5, day, hour), step_h, 2.0, 359.0, value)

    analyses = [step("analysis", 0, 0, 10.0), step("analysis", 0, 0, None), step("analysis", 0, 3, 99.0), step("analysis", 6, 1, 99.0), step("analysis", 12, 0, 20.0)]
    # All hours of May 1st, numbered 1 to 24; the next day lacks its last one.
    forecasts = [step("forecast", h, s, float(h + s), d) for d in (1, 2) for h in (0, 6, 12, 18) for s in range(1, 7) if (d, h, s) != (2, 18, 6)]
    cycles = spark.createDataFrame([*analyses, *forecasts], "product string, variable string, cycle_ts timestamp, step_h int, lat double, lon double, value float")
    assert rows(normalize.analysis_step(cycles).select("cycle_ts", "value")) == [(datetime(2023, 5, 1, 0), 10.0), (datetime(2023, 5, 1, 12), 20.0)]
    assert rows(daily.analysis_daily_mean(cycles)) == [("wind", may(1), 2.0, -1.0, 15.0)]
    assert rows(daily.forecast_daily_mean(cycles).select("variable", "day", "lat", "lon", "value")) == [("wind", may(1), 2.0, -1.0, 12.5)]
    valid = normalize.valid_time(cycles).where("step_h = 6").agg(F.min("valid_ts"), F.max("valid_ts")).first()
    assert tuple(valid) == (datetime(2023, 5, 1, 6), datetime(2023, 5, 2, 18))


def test_tiles_published_later_are_not_empty(spark):
    tile = ("gauges", "a", "rain", jan(1))
    noon = datetime(2023, 1, 5, 12)
    markers = [(*tile, "n00e000", noon), (*tile, "n00e000\n", noon + timedelta(1)), (*tile, "n00e010", noon), (*tile, "n10e000", noon)]
    listed = [(*tile, "n00e000", noon + timedelta(hours=1)), (*tile, "n00e010", noon + timedelta(hours=1))]
    key = "dataset string, version string, variable string, day date, tile_id string, "
    empty = tiles.merge_empty_tiles(spark.createDataFrame(markers, key + "marked_at timestamp"), spark.createDataFrame(listed, key + "last_modified timestamp"))
    assert rows(empty.select("tile_id", "marked_at")) == [("n00e000", noon + timedelta(1)), ("n10e000", noon)]


def test_cells_of_a_tile(spark):
    cells = [("gauges", "a", "rain", may(1), lat, lon, v) for lat, lon, v in ((9.9, 9.9, None), (9.9, 10.0, 1.0), (10.0, 10.0, None), (9.0, 19.9, None))]
    cut = tiles.cut_tiles(spark.createDataFrame(cells, "dataset string, version string, variable string, day date, lat double, lon double, value float"))
    assert rows(cut.select("tile_id", "n_cells", "n_valid")) == [("n00e000", 1, 0), ("n00e010", 2, 1), ("n10e010", 1, 0)]
    assert rows(tiles.find_empty_tiles(cut).select("tile_id")) == [("n00e000",), ("n10e010",)]


def test_tiles_that_contradict_their_markers(spark):
    noon = datetime(2023, 5, 9, 12)
    tile = ("gauges", "a", "rain")
    listed = [(*tile, may(1), "n00e000", 9, noon), (*tile, may(4), "n00e000", 0, noon), (*tile, may(2), "n10e000", 9, noon), (*tile, may(3), "n10e000", 0, noon)]
    marked = [(*tile, may(2), "n00e000 \n", noon), (*tile, may(3), "n10e000", noon), (*tile, may(3), "n10e000", noon - timedelta(1)), (*tile, may(9), "n1e0", noon)]
    key = "dataset string, version string, variable string, day date, tile_id string, "
    found = tiles.audit_tiles(spark.createDataFrame(listed, key + "size_bytes bigint, last_modified timestamp"), spark.createDataFrame(marked, key + "marked_at timestamp"))
    assert rows(found.select("tile_id", "day", "finding")) == [
        ("n00e000", may(3), "lost"), ("n00e000", may(4), "broken"), ("n10e000", may(1), "lost"), ("n10e000", may(3), "stale"), ("n10e000", may(4), "lost")]
