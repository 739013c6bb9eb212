"""Audits: health findings, scene status, catalog rows and summaries.

Lateness is ``(as_of - lag_days) - last written day`` in days: how far a
series trails what its source has already published.  A closed archive's
``end_date`` is ignored unless ``cap_at_end`` is set.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcube.operators.ledger import SERIES, coverage, gap_runs

# Days of lateness tolerated: the verify report warns after LATE_DAYS, and a
# series more than INCOMPLETE_DAYS behind misses the bulk of its history.
LATE_DAYS = 3
INCOMPLETE_DAYS = 90


def _lateness(as_of: dt.date | str, cap_at_end: bool = False) -> Column:
    published = F.date_sub(F.lit(as_of).cast("date"), F.col("lag_days"))
    if cap_at_end:
        published = F.least(published, F.coalesce(F.col("end_date"), published))
    return F.datediff(published, F.col("last_day"))


def health_findings(merged: DataFrame, datasets: DataFrame, as_of, cap_at_end: bool = False) -> DataFrame:
    """Verify report: findings per series with a ledger, and the repair range.

    ``no_data`` when nothing is written; ``gaps`` with the first and last gap
    day; ``incomplete`` when lateness exceeds 90 days, else ``late`` beyond 3,
    to be repaired from the day after the last written one.  A series with no
    finding gets one ``healthy`` row.
    """
    cov = coverage(merged)
    runs = gap_runs(merged).groupBy(*SERIES).agg(F.min("gap_start").alias("gap_first"),
                                                 F.max("gap_end").alias("gap_last"))
    lag = datasets.select("dataset", "version", "lag_days", "end_date")
    s = cov.join(runs, SERIES, "left").join(lag, ["dataset", "version"], "left")
    late = _lateness(as_of, cap_at_end)

    def finding(name, cond, n, start, end):
        return F.when(cond, F.struct(F.lit(name).alias("finding"), n.cast("int").alias("n"),
                                     start.cast("date").alias("repair_start"),
                                     end.cast("date").alias("repair_end")))

    null_date = F.lit(None).cast("date")
    after_last = F.date_add("last_day", 1)
    found = F.array_compact(F.array(
        finding("no_data", F.col("n_written") == 0, F.lit(0), null_date, null_date),
        finding("gaps", F.col("n_gaps") > 0, F.col("n_gaps"), F.col("gap_first"), F.col("gap_last")),
        finding("incomplete", late > INCOMPLETE_DAYS, late, after_last, null_date),
        finding("late", (late > LATE_DAYS) & (late <= INCOMPLETE_DAYS), late, after_last, null_date)))
    healthy = F.array(F.struct(F.lit("healthy").alias("finding"), F.lit(0).alias("n"),
                               null_date.alias("repair_start"), null_date.alias("repair_end")))
    all_findings = F.when(F.size(found) > 0, found).otherwise(healthy)
    return (s.select(*SERIES, F.explode(all_findings).alias("f"))
            .select(*SERIES, "f.*"))


def scene_status(merged: DataFrame, entries: DataFrame, datasets: DataFrame,
                 dataset_variables: DataFrame, scenes: DataFrame, as_of) -> DataFrame:
    """Status of every configured scene and variable, with its written span.

    ``empty`` when nothing is written; ``ok`` with no gaps and lateness of at
    most 90 days; else ``partial``.  An empty pair of an ``index`` scene for
    which the ledger has no entry at all is ``na`` (not applicable).  The pairs
    come from two bounded configuration tables; variables are broadcast.
    """
    cov = coverage(merged).select(*SERIES, "first_day", "last_day", "n_gaps")
    logged = entries.select("dataset", "version", "scene").distinct().withColumn("_logged", F.lit(True))
    variables = (dataset_variables.select("dataset", "version", "variable")
                                  .distinct())
    pairs = scenes.select("scene", "kind").crossJoin(variables)
    lag = datasets.select("dataset", "version", "lag_days", "end_date")
    s = (pairs.join(cov, SERIES, "left").join(lag, ["dataset", "version"], "left")
         .join(logged, ["dataset", "version", "scene"], "left"))
    late = _lateness(as_of)
    status = (F.when(F.col("first_day").isNull() & (F.col("kind") == "index")
                     & F.col("_logged").isNull(), F.lit("na"))
              .when(F.col("first_day").isNull(), F.lit("empty"))
              .when((F.col("n_gaps") == 0) & (late <= INCOMPLETE_DAYS), F.lit("ok"))
              .otherwise(F.lit("partial")))
    return s.select("dataset", "version", "variable", "scene", status.alias("status"),
                    "first_day", "last_day")


def catalog_rollup(status: DataFrame) -> DataFrame:
    """Per dataset variable: scenes by status, overall written span, a label.

    ``complete`` when every applicable scene is ok (also when none applies);
    ``in_progress`` when any is ok or partial; else ``pending``.
    """
    agg = (status.groupBy("dataset", "version", "variable")
           .agg(F.count_if(F.col("status") == "ok").alias("n_ok"),
                F.count_if(F.col("status") == "partial").alias("n_partial"),
                F.count_if(F.col("status") == "empty").alias("n_empty"),
                F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")))
    label = (F.when(F.col("n_ok") == F.col("n_ok") + F.col("n_partial") + F.col("n_empty"),
                    F.lit("complete"))
             .when(F.col("n_ok") + F.col("n_partial") > 0, F.lit("in_progress"))
             .otherwise(F.lit("pending")))
    return agg.withColumn("label", label)


def bbox_text() -> Column:
    """A scene box as ``west,south,east,north`` with the shortest exact decimals."""
    return F.concat_ws(",", *[F.col(c).cast("string") for c in ("west", "south", "east", "north")])


def catalog_table(merged: DataFrame, datasets: DataFrame, dataset_variables: DataFrame,
                  scenes: DataFrame, resolution: DataFrame, as_of) -> DataFrame:
    """One catalog row per scene and variable with written data.

    Units, box, grid resolution, written span, days, gaps and status:
    ``complete`` with no gaps and lateness of at most 90 days, else ``partial``.
    """
    cov = coverage(merged).where(F.col("n_written") > 0)
    units = (dataset_variables.select("dataset", "version", "variable", "units")
                              .dropDuplicates(["dataset", "version", "variable"]))
    boxes = scenes.select("scene", bbox_text().alias("bbox"))
    lag = datasets.select("dataset", "version", "lag_days", "end_date")
    res = resolution.select("dataset", "version", "resolution_deg")
    s = (cov.join(units, ["dataset", "version", "variable"]).join(boxes, "scene")
         .join(lag, ["dataset", "version"], "left").join(res, ["dataset", "version"], "left"))
    status = F.when((F.col("n_gaps") == 0) & (_lateness(as_of) <= INCOMPLETE_DAYS),
                    F.lit("complete")).otherwise(F.lit("partial"))
    return s.select("dataset", "version", "variable", "units", "scene", "bbox", "resolution_deg",
                    "first_day", "last_day", F.col("n_written").alias("n_days"),
                    F.col("n_gaps").alias("gaps"), status.alias("status"))


def dataset_summary(merged: DataFrame) -> DataFrame:
    """Per dataset with written data: span, variables and number of scenes."""
    written = merged.where(F.col("state") == "written")
    return (written.groupBy("dataset", "version")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.array_sort(F.collect_set("variable")).alias("variables"),
                 F.count_distinct("scene").alias("n_scenes")))


def grid_resolution(axes: DataFrame, scenes: DataFrame) -> DataFrame:
    """Grid spacing per dataset from the first scene (by id) with two latitudes.

    The spacing is the distance between the first two latitudes, rounded
    half-even to 3 decimals.
    """
    lat = axes.where((F.col("axis") == "lat") & F.col("idx").isin(0, 1))
    per_scene = (lat.groupBy("dataset", "version", "scene")
                 .agg(F.count(F.lit(1)).alias("_n"),
                      F.abs(F.max_by("coord", "idx") - F.min_by("coord", "idx")).alias("_step"))
                 .where(F.col("_n") == 2))
    ids = scenes.select("scene", "scene_id")
    return (per_scene.join(ids, "scene")
            .groupBy("dataset", "version")
            .agg(F.min_by(F.struct("scene", "_step"), "scene_id").alias("_s"))
            .select("dataset", "version", F.col("_s.scene").alias("scene"),
                    F.bround(F.col("_s._step"), 3).alias("resolution_deg")))


def cube_findings(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Days on which stored cubes and ledger disagree, per series.

    ``lost``: recorded as written, but the cube has no row.  ``unrecorded``: the
    cube has rows but the ledger no entry.  ``wrongly_missing``: the cube has
    rows but the ledger says missing.  Each variable is compared from the first
    to the last day that any scene's cube holds; one without rows is left out.
    """
    product, field = ["dataset", "version", "variable"], SERIES + ["day"]
    held = stored.select(*field, F.lit(True).alias("_held")).distinct()
    span = held.groupBy(*product).agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    entries = merged.join(span, product).where(F.col("day").between(F.col("_a"), F.col("_b"))).select(*field, "state")
    finding = (F.when(F.col("_held").isNull(), F.when(F.col("state") == "written", "lost"))
               .when(F.col("state").isNull(), "unrecorded").when(F.col("state") == "missing", "wrongly_missing"))
    return (entries.join(held, field, "full").select(*field, finding.alias("finding"))
            .where(F.col("finding").isNotNull()))
