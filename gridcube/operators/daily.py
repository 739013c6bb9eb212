"""Daily values from sub-daily fields.

A day counts only when complete: exactly 24 distinct time steps carry its label
for the variable.  Completeness is judged on the time axis over all cells, so a
cell that is empty all day does not drop the day for the others.  Per cell the
statistic skips nulls and is null (never 0) when a cell has no valid value.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.functions.days import HOURS_PER_DAY, WINDOWS, day_label
from gridcube.functions.geo import wrap_lon
from gridcube.operators.normalize import analysis_step, standardize_hourly, valid_time

# Day window used by each hourly statistic: totals are hour-ending, as
# accumulated fields are stamped at the end of their hour.
STAT_WINDOW = {"max": "calendar", "mean": "calendar", "sum": "hour_ending"}


def time_axis(hourly: DataFrame, ts: str = "ts") -> DataFrame:
    """Distinct (variable, ts) of a feed: the time steps it delivered."""
    return hourly.select("variable", F.col(ts).alias("ts")).distinct()


def complete_days(hourly: DataFrame, ts: str = "ts",
                  windows: tuple[str, ...] = WINDOWS) -> DataFrame:
    """Per variable, window and label day: distinct time steps and completeness."""
    axis = time_axis(hourly, ts)
    labelled = axis.select("variable", F.explode(F.array(*[
        F.struct(F.lit(w).alias("window"), day_label(F.col("ts"), w).alias("day"))
        for w in windows])).alias("_l"), "ts")
    counted = (labelled.groupBy("variable", F.col("_l.window").alias("window"),
                                F.col("_l.day").alias("day"))
               .agg(F.count(F.lit(1)).cast("int").alias("n_steps")))
    return counted.withColumn("complete", F.col("n_steps") == HOURS_PER_DAY)


def _complete_labels(hourly: DataFrame, ts: str = "ts") -> DataFrame:
    """Complete (variable, window, day) triples."""
    return complete_days(hourly, ts).where("complete").select("variable", "window", "day")


def _aggregate(values, statistic):
    v = F.col("value").cast("double")
    if statistic == "max":
        return F.max(F.col("value"))
    if statistic == "mean":
        return F.avg(v).cast("float")
    if statistic == "sum":
        return F.sum(v).cast("float")
    raise ValueError(f"unknown statistic {statistic!r}")


def daily_aggregate(hourly: DataFrame, statistic: str) -> DataFrame:
    """Per cell ``max``, ``mean`` or ``sum`` over each complete day of an hourly feed.

    ``hourly`` is the raw feed (``variable, ts, lat, lon, value, ingested_at``);
    it is standardized first.  Max and mean use calendar days, sums
    hour-ending days.  Output: ``variable, day, lat, lon, value``.
    """
    window = STAT_WINDOW[statistic]
    std = standardize_hourly(hourly)
    per_cell = (std.groupBy("variable", "lat", "lon", day_label(F.col("ts"), window).alias("day"))
                .agg(_aggregate(None, statistic).alias("value")))
    done = _complete_labels(hourly).where(F.col("window") == window).drop("window")
    return (per_cell.join(done, ["variable", "day"], "left_semi")
            .select("variable", "day", "lat", "lon", "value"))


def daily_max(hourly: DataFrame) -> DataFrame:
    """Per cell maximum over each complete calendar day."""
    return daily_aggregate(hourly, "max")


def daily_mean(hourly: DataFrame) -> DataFrame:
    """Per cell mean over each complete calendar day (double, returned as float)."""
    return daily_aggregate(hourly, "mean")


def daily_sum(hourly: DataFrame) -> DataFrame:
    """Per cell total over each complete hour-ending day; null when no valid hour."""
    return daily_aggregate(hourly, "sum")


def daily_stats(hourly: DataFrame, routes: DataFrame,
                time_steps: DataFrame | None = None) -> DataFrame:
    """Daily output variables, each with its configured statistic.

    ``routes`` holds ``dataset, version, variable, source, statistic`` for the
    outputs routed to the hourly feed (see ``route_variables``).  One source
    can feed several outputs; each standardized hour row meets its outputs
    through a join with the small routing table, and a single grouping
    computes every output, keyed by the source cell so the rows stay in the
    partitions of the standardization shuffle.

    When ``hourly`` was cut to an area, ``time_steps`` is the uncut feed, over
    which days are judged complete.
    """
    hourly_routes = routes.where(F.col("route") == "hourly") if "route" in routes.columns else routes
    r = hourly_routes.select(
        "dataset", "version", F.col("variable").alias("_output"),
        F.col("source").alias("variable"), "statistic")
    std = standardize_hourly(hourly.join(r.select("variable").distinct(), "variable", "left_semi"))
    label = (F.when(F.col("statistic") == "sum", day_label(F.col("ts"), "hour_ending"))
             .otherwise(day_label(F.col("ts"), "calendar")))
    window = F.when(F.col("statistic") == "sum", F.lit("hour_ending")).otherwise(F.lit("calendar"))
    v = F.col("value").cast("double")
    grouped = (std.join(r, "variable")
               .groupBy("variable", "lat", "lon", "dataset", "version", "_output", "statistic",
                        label.alias("day"), window.alias("window"))
               .agg(F.max("value").alias("_max"), F.avg(v).alias("_mean"), F.sum(v).alias("_sum")))
    value = (F.when(F.col("statistic") == "max", F.col("_max"))
             .when(F.col("statistic") == "mean", F.col("_mean").cast("float"))
             .otherwise(F.col("_sum").cast("float")))
    done = _complete_labels(hourly if time_steps is None else time_steps)
    return (grouped.join(done, ["variable", "window", "day"], "left_semi")
            .select("dataset", "version", F.col("_output").alias("variable"), "day",
                    "lat", "lon", value.alias("value")))


def restated_stats(hourly: DataFrame, routes: DataFrame, datasets: DataFrame, as_of: str) -> DataFrame:
    """Daily outputs as they stood at an instant beside those of today.

    ``as_of`` is a UTC timestamp.  Only rows ingested by then make up the
    earlier values, and they alone decide which days were complete.  Days that
    the dataset's lag kept from publication are left out.  ``status`` is
    ``added``, ``withdrawn``, ``revised`` (one value null, or a relative
    difference above 1e-6) or ``same``.
    """
    instant = F.lit(as_of + "+00:00").cast("timestamp")
    until = F.to_date(F.lit(as_of))
    # the last hour of an hour-ending day is the next day's first
    near = hourly.where(F.col("ts") < F.date_add(until, 2))
    key = ["dataset", "version", "variable", "day", "lat", "lon"]
    now = daily_stats(near, routes).withColumnRenamed("value", "value_now").withColumn("_now", F.lit(True))
    then = (daily_stats(near.where(F.col("ingested_at") <= instant), routes)
            .withColumnRenamed("value", "value_then").withColumn("_then", F.lit(True)))
    a, b = F.col("value_then").cast("double"), F.col("value_now").cast("double")
    apart = F.abs(a - b) > 1e-6 * F.greatest(F.abs(a), F.abs(b))
    status = (F.when(F.col("_then").isNull(), "added").when(F.col("_now").isNull(), "withdrawn")
              .when((a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False)), "revised").otherwise("same"))
    return (then.join(now, key, "full").join(datasets.select("dataset", "version", "lag_days"), ["dataset", "version"])
            .where(F.col("day") <= F.date_sub(until, F.col("lag_days")))
            .select(*key, "value_then", "value_now", status.alias("status")))


def analysis_daily_mean(cycles: DataFrame) -> DataFrame:
    """Calendar-day mean of the 6-hourly analyses per cell, with no completeness check.

    Days with fewer cycles are kept; a day with no analysis has no rows.
    """
    an = analysis_step(cycles)
    return (an.groupBy("variable", F.to_date("cycle_ts").alias("day"), "lat",
                       wrap_lon(F.col("lon")).alias("lon"))
            .agg(F.avg(F.col("value").cast("double")).cast("float").alias("value")))


def forecast_daily_mean(cycles: DataFrame, time_steps: DataFrame | None = None) -> DataFrame:
    """Mean of forecast steps over each complete hour-ending day, per cell.

    When ``cycles`` was cut to an area, ``time_steps`` is the uncut feed.
    """
    vt = valid_time(cycles)
    per_cell = (vt.groupBy("variable", day_label(F.col("valid_ts"), "hour_ending").alias("day"),
                           "lat", wrap_lon(F.col("lon")).alias("lon"))
                .agg(F.avg(F.col("value").cast("double")).cast("float").alias("value")))
    axis = ((cycles if time_steps is None else time_steps).where(F.col("product") == "forecast")
            .select("variable", (F.col("cycle_ts") + F.make_dt_interval(
                F.lit(0), F.col("step_h"))).alias("valid_ts")))
    done = (
        complete_days(axis, "valid_ts", ("hour_ending",)).where("complete")
        .select("variable", "day"))
    return per_cell.join(done, ["variable", "day"], "left_semi")


def monthly_irradiation(daily_radiation: DataFrame) -> DataFrame:
    """Monthly kWh per square metre from daily J m-2 totals.

    Negative days count as zero, null days are skipped; no days-in-month
    scaling.  ``n_days`` counts the non-null days summed.
    """
    v = F.col("value").cast("double")
    floored = F.when(v < 0, F.lit(0.0)).otherwise(v)
    return (daily_radiation
            .groupBy(F.trunc("day", "month").alias("month"), "lat", "lon")
            .agg((F.sum(floored) / 3.6e6).alias("kwh_m2"),
                 F.count(v).alias("n_days")))
