"""Ledger laws: merge order does not matter and span counts add up."""
import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcube.operators import ledger

SCHEMA = "dataset string, version string, scene string, variable string, day date, state string"
D0 = dt.date(2024, 1, 1)

entries = st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["written", "missing"])),
                   min_size=0, max_size=30)


def frame(spark, items):
    return spark.createDataFrame([("d", "v", "s", "x", D0 + dt.timedelta(days=i), s) for i, s in items],
                                 SCHEMA)


@settings(max_examples=12, deadline=None)
@given(entries)
def test_merge_ignores_order_and_repeats(spark, items):
    shuffled = list(items) * 2
    random.Random(7).shuffle(shuffled)
    a = {(r.day, r.state) for r in ledger.merge_ledger(frame(spark, items)).collect()}
    b = {(r.day, r.state) for r in ledger.merge_ledger(frame(spark, shuffled)).collect()}
    assert a == b
    for i, s in items:
        if s == "written":
            assert (D0 + dt.timedelta(days=i), "written") in a


@settings(max_examples=12, deadline=None)
@given(entries)
def test_written_missing_and_gaps_fill_the_span(spark, items):
    merged = ledger.merge_ledger(frame(spark, items))
    cov = ledger.coverage(merged).collect()
    gaps = ledger.gap_days(merged).count()
    if not items:
        assert cov == []
        return
    c = cov[0]
    if c.first_day is None:
        assert (c.n_written, c.n_gaps, c.n_missing) == (0, 0, 0)
    else:
        assert c.n_written + c.n_gaps + c.n_missing == (c.last_day - c.first_day).days + 1
        assert c.n_gaps == gaps
    runs = ledger.date_runs(merged)
    assert (runs.agg(F.sum("n_days")).first()[0] or 0) == c.n_written
