"""The ledger: which days each series holds, and what is owed.

A series is (dataset, version, scene, variable).  Three kinds of absence are
kept apart: a day logged ``missing`` (absent at source), a gap (a day inside
the written span with no entry), and history before the first written day,
which is never a gap.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["dataset", "version", "scene", "variable"]


def merge_ledger(entries: DataFrame) -> DataFrame:
    """One state per series and day: ``written`` if any entry is written, else ``missing``.

    Commutative and idempotent: repeated entries and run order do not matter,
    and a written day never becomes missing.  Partial aggregation runs before
    the shuffle, so repeated log lines are combined map-side.
    """
    return (entries.groupBy(*SERIES, "day")
            .agg(F.max((F.col("state") == "written").cast("int")).alias("_w"))
            .select(*SERIES, "day",
                    F.when(F.col("_w") == 1, F.lit("written")).otherwise(F.lit("missing"))
                    .alias("state")))


def _with_span(merged: DataFrame) -> DataFrame:
    """Merged entries with the series' first and last written day."""
    w = Window.partitionBy(*SERIES)
    written_day = F.when(F.col("state") == "written", F.col("day"))
    return (merged.withColumn("first_day", F.min(written_day).over(w))
            .withColumn("last_day", F.max(written_day).over(w)))


def gap_runs(merged: DataFrame) -> DataFrame:
    """Runs of consecutive gap days per series: ``gap_start``, ``gap_end``.

    Entries inside the written span are ordered per series; a jump of more than
    one day between neighbours is a run of gap days.  Only the runs are
    produced, never a full calendar of the span.
    """
    spanned = _with_span(merged).where(F.col("day").between(F.col("first_day"), F.col("last_day")))
    order = Window.partitionBy(*SERIES).orderBy("day")
    nxt = F.lead("day").over(order)
    return (spanned.select(*SERIES, "day", nxt.alias("_next"))
            .where(F.datediff("_next", "day") > 1)
            .select(*SERIES, F.date_add("day", 1).alias("gap_start"),
                    F.date_sub("_next", 1).alias("gap_end")))


def gap_days(merged: DataFrame) -> DataFrame:
    """Days inside each written span that are neither written nor missing."""
    return (gap_runs(merged)
            .select(*SERIES, F.explode(F.sequence("gap_start", "gap_end")).alias("day")))


def coverage(merged: DataFrame) -> DataFrame:
    """Per series: written span, days written, gaps, and days missing at source.

    ``n_written + n_gaps + n_missing`` equals the span length; ``n_missing``
    counts missing days inside the span, ``n_missing_all`` all of them.
    """
    spanned = _with_span(merged)
    written = F.col("state") == "written"
    missing = F.col("state") == "missing"
    inside = F.col("day").between(F.col("first_day"), F.col("last_day"))
    agg = (spanned.groupBy(*SERIES)
           .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
                F.count_if(written).alias("n_written"),
                F.count_if(missing & inside).alias("n_missing"),
                F.count_if(missing).alias("n_missing_all")))
    span = F.datediff("last_day", "first_day") + 1
    n_gaps = F.coalesce(span - F.col("n_written") - F.col("n_missing"), F.lit(0))
    return agg.select(*SERIES, "first_day", "last_day", "n_written",
                      n_gaps.cast("bigint").alias("n_gaps"), "n_missing", "n_missing_all")


def date_runs(merged: DataFrame) -> DataFrame:
    """Maximal runs of consecutive written days per series.

    Consecutive days share ``day - row_number()``; missing days and gaps both
    break a run since only written days are numbered.
    """
    written = merged.where(F.col("state") == "written")
    order = Window.partitionBy(*SERIES).orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(order))
    return (written.select(*SERIES, "day", island.alias("_island"))
            .groupBy(*SERIES, "_island")
            .agg(F.min("day").alias("run_start"), F.max("day").alias("run_end"))
            .select(*SERIES, "run_start", "run_end",
                    (F.datediff("run_end", "run_start") + 1).alias("n_days")))


RANGE_ARROW = " → "
ELLIPSIS = "…"


def gap_ranges(merged: DataFrame, shown: int = 3) -> DataFrame:
    """Gaps as short text: the first ``shown`` runs, then an ellipsis if more.

    A run is rendered as its ISO day when one day long, else ``first → last``.
    Only the first runs are kept per series before collecting, so no series
    collects more than ``shown`` items.
    """
    runs = gap_runs(merged)
    order = Window.partitionBy(*SERIES).orderBy("gap_start")
    text = F.when(F.col("gap_start") == F.col("gap_end"), F.date_format("gap_start", "yyyy-MM-dd")) \
        .otherwise(F.concat(F.date_format("gap_start", "yyyy-MM-dd"), F.lit(RANGE_ARROW),
                            F.date_format("gap_end", "yyyy-MM-dd")))
    first = (runs.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= shown)
             .groupBy(*SERIES)
             .agg(F.array_sort(F.collect_list(F.struct(F.col("_rn"), text.alias("t")))).alias("_runs")))
    counts = runs.groupBy(*SERIES).agg(F.count(F.lit(1)).cast("int").alias("n_runs"))
    joined = first.join(counts, SERIES)
    listed = F.array_join(F.transform("_runs", lambda r: r["t"]), ", ")
    ranges = F.concat(listed, F.when(F.col("n_runs") > shown, F.lit(ELLIPSIS)).otherwise(F.lit("")))
    return joined.select(*SERIES, "n_runs", ranges.alias("ranges"))


def ledger_delta(decided: DataFrame) -> DataFrame:
    """New ledger entries from the deciding attempt of each granule.

    ``ok`` granules write their days, ``missing`` ones mark them missing, and
    failed granules add nothing, so they stay pending.  When two granules give
    the same day, written wins.
    """
    entries = (decided.where(F.col("outcome").isin("ok", "missing"))
               .select(*SERIES, F.explode(F.array_distinct("dates")).alias("day"),
                       F.when(F.col("outcome") == "ok", F.lit("written"))
                       .otherwise(F.lit("missing")).alias("state")))
    return merge_ledger(entries)
