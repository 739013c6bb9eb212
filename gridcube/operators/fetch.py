"""Download attempts: deciding outcomes, run summaries, previews and addresses.

Every granule requested for a scene ends with one outcome: ``ok``,
``missing`` (absent at source) or ``error`` (still pending).  One failed
granule never affects the others.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRANULE = ["scene", "granule_key"]


def deciding_attempts(fetch_log: DataFrame) -> DataFrame:
    """The attempt that decides each (scene, granule_key), with attempt counts.

    The latest ``started_at`` decides, ties going to the largest
    ``attempt_id``.  Keeps the deciding attempt's columns and adds
    ``n_attempts`` (distinct attempt ids of the pair).
    """
    cols = [c for c in fetch_log.columns if c not in GRANULE]
    picked = (fetch_log.groupBy(*GRANULE)
              .agg(F.max_by(F.struct(*cols), F.struct("started_at", "attempt_id")).alias("_d"),
                   F.count_distinct("attempt_id").alias("n_attempts")))
    return picked.select(*GRANULE, "_d.*", "n_attempts")


def ingest_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Final outcome per (scene, granule_key), with its error and day count."""
    d = deciding_attempts(fetch_log)
    return d.select("scene", "granule_key", "outcome", "n_attempts",
                    F.size(F.array_distinct("dates")).alias("n_days"),
                    F.when(F.col("outcome") == "error", F.col("error")).alias("last_error"))


def first_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group with their 1-based ``rank`` and ``n_more``.

    The ranking filter lets Spark limit each group before the shuffle; the
    group sizes come from a separate partial aggregation, so no group is ever
    gathered whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    top = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return (top.join(sizes, group)
            .withColumn("n_more", F.greatest(F.col("_n") - k, F.lit(0)).cast("bigint"))
            .drop("_n"))


def preview_errors(fetch_log: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` failed attempts per scene by (started_at, attempt_id)."""
    errors = fetch_log.where(F.col("outcome") == "error")
    out = first_per_group(errors, ["scene"], ["started_at", "attempt_id"], k)
    return out.select("scene", F.col("rank").cast("int").alias("rank"), "attempt_id",
                      "granule_key", "error", "n_more")


def run_summary(fetch_log: DataFrame, max_errors: int = 20) -> DataFrame:
    """One row per scene run: granules and days by final outcome, timing, first errors.

    Days are counted as distinct (granule_key, day) pairs, not granules.  The
    error list holds the first ``max_errors`` failed granules by key.
    """
    d = deciding_attempts(fetch_log)
    counts = d.groupBy("scene").agg(
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "missing").alias("n_missing"),
        F.count_if(F.col("outcome") == "error").alias("n_failed"))
    days = (d.where(F.col("outcome").isin("ok", "missing"))
            .select("scene", "granule_key", "outcome", F.explode("dates").alias("day"))
            .distinct()
            .groupBy("scene")
            .agg(F.count_if(F.col("outcome") == "ok").alias("days_written"),
                 F.count_if(F.col("outcome") == "missing").alias("days_missing")))
    timing = fetch_log.groupBy("scene").agg(F.min("started_at").alias("started"),
                                            F.max("finished_at").alias("finished"))
    failed = d.where(F.col("outcome") == "error")
    w = Window.partitionBy("scene").orderBy("granule_key")
    first_errors = (failed.withColumn("_rn", F.row_number().over(w))
                    .where(F.col("_rn") <= max_errors)
                    .groupBy("scene")
                    .agg(F.array_sort(F.collect_list(F.struct("_rn", "error"))).alias("_e"))
                    .select("scene", F.transform("_e", lambda e: e["error"]).alias("errors")))
    out = (counts.join(days, "scene", "left").join(timing, "scene")
           .join(first_errors, "scene", "left"))
    return out.select(
        "scene", "n_ok", "n_missing", "n_failed",
        F.coalesce("days_written", F.lit(0)).cast("bigint").alias("days_written"),
        F.coalesce("days_missing", F.lit(0)).cast("bigint").alias("days_missing"),
        "started", "finished",
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"))


# Download address layout of the archive's sources: the dataset, version and
# variable folders, the year, then a file named by dataset, variable and the
# granule's period label (yyyy.MM.dd for day granules, yyyy.MM for month).
URL_PREFIX = "https://data.example-archive.invalid"
PERIOD_LABEL = {"day": "yyyy.MM.dd", "month": "yyyy.MM"}
PERIOD_EXT = {"day": "tif.gz", "month": "nc"}


def source_url(prefix: str = URL_PREFIX):
    """Column expression expanding the address template of a granule row."""
    first = F.element_at(F.col("dates"), 1)
    label = (F.when(F.col("period") == "day", F.date_format(first, PERIOD_LABEL["day"]))
             .when(F.col("period") == "month", F.date_format(first, PERIOD_LABEL["month"])))
    ext = (F.when(F.col("period") == "day", F.lit(PERIOD_EXT["day"]))
           .when(F.col("period") == "month", F.lit(PERIOD_EXT["month"])))
    return F.concat_ws("/", F.lit(prefix), "dataset", "version", "variable",
                       F.date_format(first, "yyyy"),
                       F.concat_ws(".", "dataset", "variable", label, ext))


def source_urls(fetch_log: DataFrame, prefix: str = URL_PREFIX) -> DataFrame:
    """Expanded address of each (scene, granule_key) from its first attempt.

    ``matches`` tells whether the logged address equals the expansion.
    """
    cols = [c for c in fetch_log.columns if c not in GRANULE]
    first = (fetch_log.groupBy(*GRANULE)
             .agg(F.min_by(F.struct(*cols), F.struct("started_at", "attempt_id")).alias("_f"))
             .select(*GRANULE, "_f.*"))
    url = source_url(prefix)
    return first.select("scene", "granule_key", url.alias("url"),
                        F.coalesce(url == F.col("url"), F.lit(False)).alias("matches"))
