"""Day windows and date ranges.

Two day windows label sub-daily instants:

* ``calendar``: day D covers 00:00 to 23:00 UTC; label ``to_date(ts)``.
* ``hour_ending``: day D covers 01:00 on D to 00:00 on D+1; label
  ``to_date(ts - 1 hour)``, so a value at midnight closes the previous day.
"""
from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOWS = ("calendar", "hour_ending")
HOURS_PER_DAY = 24


def day_label(ts: Column, window: str) -> Column:
    """Date label of an instant under a day window."""
    if window == "calendar":
        return F.to_date(ts)
    if window == "hour_ending":
        return F.to_date(ts - F.expr("INTERVAL 1 HOUR"))
    raise ValueError(f"unknown day window {window!r}")


def days_between(start: Column, end: Column) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive; null if reversed or open."""
    return F.when(start.isNotNull() & end.isNotNull() & (start <= end),
                  F.sequence(start, end))


#: A filter on days names at most so many spans; nearer ones are joined beyond it.
MOST_SPANS = 50


def spans_of(days: list[date]) -> list[tuple[date, date]]:
    """Runs of consecutive days as (first, last), joined across the shortest gaps while there are too many."""
    days = sorted(set(days))
    gaps = sorted(((b - a).days, b) for a, b in zip(days, days[1:]) if (b - a).days > 1)
    breaks = {b for _, b in gaps[max(0, len(gaps) - MOST_SPANS + 1):]}
    firsts = [d for i, d in enumerate(days) if i == 0 or d in breaks]
    lasts = [days[days.index(d) - 1] for d in firsts[1:]] + days[-1:]
    return list(zip(firsts, lasts))


def on_days(at: Column, days: list[date], before: int = 0, after: int = 0) -> Column:
    """Whether a date or timestamp lies in one of the days, or so many days around them.

    Plain comparisons with literals, which a Parquet scan uses to skip what lies
    outside; up to ``MOST_SPANS`` spans are told apart, so more days may pass.
    """
    found = F.lit(False)
    for first, last in spans_of(days):
        found = found | ((at >= F.lit(first - timedelta(before))) & (at < F.lit(last + timedelta(1 + after))))
    return found
