"""Rainfall reports: monthly extremes, drought triggers and comparison of products."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["version", "variable"]
WET_MM, HEAVY_MM = 1.0, 10.0


def _dated(rows: DataFrame) -> DataFrame:
    """Rows with a value, and their day as a number for window frames."""
    return rows.where(F.col("value").isNotNull()).withColumn("_day", F.unix_date("day"))


def rolling_total(keys: list[str], days: int) -> Column:
    """Sum over the ``days`` that end with a row's day; null unless each of them has a value."""
    frame = Window.partitionBy(*keys).orderBy("_day").rangeBetween(1 - days, 0)
    return F.when(F.count("value").over(frame) == days, F.sum(F.col("value").cast("double")).over(frame))


def with_run_start(rows: DataFrame, keys: list[str], holds: Column, restart: Column) -> DataFrame:
    """Add ``_start``, the first day of the run of consecutive days on which ``holds`` is true.

    Null where it isn't.  A run also starts afresh where ``restart`` is true.
    All windows share one order per key, so they need one sort.
    """
    order = Window.partitionBy(*keys).orderBy("_day")
    goes_on = (F.lag("_day").over(order) == F.col("_day") - 1) & F.lag("_holds").over(order) & ~restart
    begins = F.col("_holds") & ~F.coalesce(goes_on, F.lit(False))
    return (rows.withColumn("_holds", holds).withColumn("_begins", F.when(begins, F.col("_day")))
            .withColumn("_start", F.when(F.col("_holds"), F.max("_begins").over(order))))


def monthly_extremes(cells: DataFrame) -> DataFrame:
    """Totals, wet and heavy days, wettest day and five days, and longest dry spell per cell and month.

    ``cells`` has one row per version, variable, cell and day.  Five days may
    begin in the month before.  A dry spell stays within its month and ends at a
    day without a value.  Months without any value have no row.
    """
    cell = PRODUCT + ["lat", "lon"]
    rows = _dated(cells).withColumn("_five", rolling_total(cell, 5))
    rows = with_run_start(rows, cell, F.col("value") < WET_MM, F.dayofmonth("day") == 1)
    return (rows.groupBy(*PRODUCT, F.to_date(F.trunc("day", "month")).alias("month"), "lat", "lon")
            .agg(F.sum(F.col("value").cast("double")).alias("total_mm"),
                 F.count_if(F.col("value") >= WET_MM).cast("int").alias("wet_days"),
                 F.count_if(F.col("value") >= HEAVY_MM).cast("int").alias("heavy_days"),
                 F.max("value").alias("max_1day_mm"), F.max("_five").alias("max_5day_mm"),
                 F.coalesce(F.max(F.col("_day") - F.col("_start") + 1), F.lit(0)).alias("longest_dry")))


def drought_triggers(values: DataFrame, days: int = 10, below_mm: float = 10.0) -> DataFrame:
    """Spells during which the rain of the last ``days`` stays below a threshold at a point.

    ``values`` has one row per version, variable, point and day.  A day counts
    only if all the days of its total have a value; a day without a total ends
    a spell.  Each release is judged on its own rows alone.
    """
    point = PRODUCT + ["point_id"]
    dry = _dated(values).withColumn("_total", rolling_total(point, days)).where(F.col("_total") < below_mm)
    spells = with_run_start(dry, point, F.lit(True), F.lit(False))
    return (spells.groupBy(*point, "_start")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"),
                 F.count(F.lit(1)).cast("int").alias("n_days"), F.min("_total").alias("lowest_mm"))
            .drop("_start"))


def compare_products(satellite: DataFrame, reanalysis: DataFrame, degrees: float = 0.25) -> DataFrame:
    """Bias, error and correlation of reanalysis rain against each satellite product.

    Both in mm.  Satellite cells are averaged over the square of ``degrees``
    around each reanalysis cell; one whose centre lies on an edge belongs to the
    square north or east of it.  Only days on which both sides have a value count.
    """
    around = round(360 / degrees)

    def square(df: DataFrame) -> DataFrame:
        column = F.floor(F.col("lon") / degrees + 0.5)
        return (df.where(F.col("value").isNotNull())
                .withColumn("_y", F.floor(F.col("lat") / degrees + 0.5))
                .withColumn("_x", F.pmod(column, F.lit(around))))

    coarse = (square(satellite).groupBy(*PRODUCT, "_y", "_x", "day")
              .agg(F.avg(F.col("value").cast("double")).alias("_s")))
    pairs = coarse.join(square(reanalysis).select("_y", "_x", "day", "lat", "lon", F.col("value").alias("_r")),
                        ["_y", "_x", "day"])
    s, r = F.col("_s"), F.col("_r")
    varied = (F.min(s) < F.max(s)) & (F.min(r) < F.max(r))
    return (pairs.groupBy(*PRODUCT, "lat", "lon")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg(s).alias("satellite_mm"), F.avg(r).alias("reanalysis_mm"),
                 F.avg(r - s).alias("bias_mm"), F.sqrt(F.avg((r - s) * (r - s))).alias("rmse_mm"),
                 F.when(varied, F.covar_pop(s, r) / (F.stddev_pop(s) * F.stddev_pop(r))).alias("correlation")))
