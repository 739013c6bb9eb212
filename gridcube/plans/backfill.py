"""Backfill of the satellite scene cubes in resumable monthly runs, and the audit of stored cubes."""
from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import audit, cube, tiles
from gridcube.operators.ledger import SERIES
from gridcube.plans.common import dataset_variables, saved_grids
from gridcube.plans.cube import SCENE_CUBE_SCHEMA, SNAPPED_CTE
from gridcube.plans.daily import (SCENE_DAILY_ANALYSIS_SQL, SCENE_DAILY_HINDCAST_SQL, SCENE_DAILY_REANALYSIS_SQL,
                                  SCENE_DAILY_SATELLITE_SQL, satellite_datasets, satellite_fields,
                                  scene_daily_analysis, scene_daily_hindcast, scene_daily_reanalysis)
from gridcube.plans.jobs import ENTRY, recorded
from gridcube.plans.ledger import MERGE_LEDGER_SQL, merged
from gridcube.plans.tiles import published_tiles, snapped_cells
from gridcube.sources import cube_store
from gridcube.sources.tables import table
from gridcube.sources.workdir import fresh_dir, save

log = logging.getLogger(__name__)

FIELD = SERIES + ["day"]
REPORT = ("pass_no int, month date, scene string, dataset string, version string, variable string, "
          "n_pending bigint, n_written bigint, n_missing bigint, n_failed bigint")


def owed_days(fields: DataFrame, grids: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every day asked for, per series, and what its delivery allows: written, missing or failed.

    ``fields`` are the accepted scene cells, ``grids`` the grid check of the
    delivered variables, ``outputs`` names the outputs of each.  All series of
    ``fields`` are owed the whole delivered range of their variable.
    """
    named = grids.withColumnRenamed("variable", "_source").join(outputs, ["dataset", "version", "_source"])
    product = ["dataset", "version", "variable"]
    days = (named.groupBy(*product).agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
            .select(*product, F.explode(F.sequence("_a", "_b")).alias("day")))
    rejected = named.where(~F.col("aligned")).select(*product, "day", F.lit("failed").alias("_failed")).distinct()
    held = fields.select(*FIELD, F.lit("written").alias("_written")).distinct()
    return (held.select(*SERIES).distinct().join(days, product).join(rejected, product + ["day"], "left")
            .join(held, FIELD, "left")
            .select(*FIELD, F.to_date(F.trunc("day", "month")).alias("month"),
                    F.coalesce("_failed", "_written", F.lit("missing")).alias("state")))


def backfill_month(owed: DataFrame, fields: DataFrame, month: date, pass_no: int, folder: str) -> None:
    """One run: write the fields that a month still owes, then record them, then report.

    The ledger in ``folder`` decides what is owed.  A failed field is neither
    written nor recorded, so the next pass tries it again.
    """
    spark = owed.sparkSession
    done = recorded(spark, f"{folder}/ledger", ENTRY).select(*FIELD)
    pending = save(owed.where(F.col("month") == month).join(done, FIELD, "left_anti"), "pending")
    if pending.isEmpty():
        return
    written = pending.where("state = 'written'").select(*FIELD)
    if not written.isEmpty():
        in_month = fields.where(F.col("day").between(F.lit(month), F.last_day(F.lit(month))))
        cube_store.upsert_fields(spark, in_month.join(written, FIELD, "left_semi"), f"{folder}/cube",
                                 series=cube_store.SCENE_SERIES)
    pending.where("state <> 'failed'").select(*FIELD, "state").write.mode("append").parquet(f"{folder}/ledger")
    counts = [F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("written", "missing", "failed")]
    report = save(pending.groupBy("month", *SERIES).agg(F.count(F.lit(1)).alias("n_pending"), *counts)
                  .withColumn("pass_no", F.lit(pass_no)), "report")
    report.write.mode("append").parquet(f"{folder}/reports")
    failed = report.agg(F.sum("n_failed")).first()[0]
    if failed:
        log.error("backfill of %s failed in part: %d fields on another grid", month, failed)


def run_backfill(spark: SparkSession, base: str) -> str:
    """Backfill the satellite scene cubes month by month, twice; the second pass retries what failed.

    Returns the folder with the cube, its ledger and the reports of all runs.
    """
    folder = fresh_dir(spark, "backfill")
    delivered = table(spark, base, "daily_grids").join(satellite_datasets(spark, base), ["dataset", "version"], "left_semi")
    grids = saved_grids(delivered)
    fields = save(satellite_fields(spark, base, grids), "scene-fields")
    outputs = (dataset_variables(spark, base).where(F.col("daily_source").isNotNull())
               .select("dataset", "version", F.col("daily_source").alias("_source"), "variable"))
    owed = save(owed_days(fields, grids, outputs), "owed")
    months = sorted(r["month"] for r in owed.select("month").distinct().collect())
    for month in months:
        backfill_month(owed, fields, month, 1, folder)
    failed = {r["month"] for r in recorded(spark, f"{folder}/reports", REPORT).where("n_failed > 0").select("month").distinct().collect()}
    for month in sorted(failed):
        backfill_month(owed, fields, month, 2, folder)
    return folder


def backfill_cubes(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the satellite scene cubes in monthly runs; returns the reports of all runs."""
    return recorded(spark, f"{run_backfill(spark, base)}/reports", REPORT)


def stored_inventory(spark: SparkSession, base: str) -> DataFrame:
    """What the archive holds once tiles are published and cubes backfilled: tiles per variable, scenes with a ledger."""
    ledger = recorded(spark, f"{run_backfill(spark, base)}/ledger", ENTRY)
    return tiles.stored_inventory(published_tiles(spark, base, snapped_cells(spark, base)), ledger)


def audit_cubes(spark: SparkSession, base: str) -> DataFrame:
    """Days on which the stored scene cubes and the ledger disagree."""
    path = fresh_dir(spark, "audited_cubes") + "/cube"
    for fields in (satellite_fields(spark, base), scene_daily_reanalysis(spark, base),
                   scene_daily_analysis(spark, base), scene_daily_hindcast(spark, base)):
        cube_store.upsert_fields(spark, fields, path, series=cube_store.SCENE_SERIES)
    return audit.cube_findings(cube_store.read_cube(spark, path, SCENE_CUBE_SCHEMA), merged(spark, base))


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the tests.

AUDIT_CUBES_SQL = f"""
with c as (select distinct dataset, version, scene, variable, day from (
  select dataset, version, scene, variable, day from ({SCENE_DAILY_SATELLITE_SQL})
  union all select dataset, version, scene, variable, day from ({SCENE_DAILY_REANALYSIS_SQL})
  union all select dataset, version, scene, variable, day from ({SCENE_DAILY_ANALYSIS_SQL})
  union all select dataset, version, scene, variable, day from ({SCENE_DAILY_HINDCAST_SQL}))),
span as (select dataset, version, variable, min(day) as a, max(day) as b from c group by all),
l as (select m.* from ({MERGE_LEDGER_SQL}) m join span using (dataset, version, variable) where m.day between a and b)
select * from (
  select dataset, version, scene, variable, day,
    case when l.state = 'written' and c.day is null then 'lost' when l.state is null then 'unrecorded'
         when l.state = 'missing' and c.day is not null then 'wrongly_missing' end as finding
  from l full join c using (dataset, version, scene, variable, day)) where finding is not null
"""

_OWED = f"""
with {SNAPPED_CTE},
v as (select distinct dataset, version, variable, daily_source from dataset_variables where daily_source is not null),
sat as (select distinct dataset, version from datasets where source = 'http_tiff'),
held as (select distinct s.scene, c.dataset, c.version, v.variable, c.day
         from snapped c join sat using (dataset, version)
         join v on v.dataset = c.dataset and v.version = c.version and v.daily_source = c.variable
         join scenes s on s.north - (c.lat - 0.025) > 1e-9 and (c.lat + 0.025) - s.south > 1e-9
           and s.east - (c.lon - 0.025) > 1e-9 and (c.lon + 0.025) - s.west > 1e-9),
span as (select v.dataset, v.version, v.variable, v.daily_source, min(day) as a, max(day) as b
         from al join v on v.dataset = al.dataset and v.version = al.version and v.daily_source = al.variable group by all),
owed as (select h.scene, h.dataset, h.version, h.variable, daily_source, cast(d.day as date) as day
         from (select distinct scene, dataset, version, variable from held) h join span using (dataset, version, variable),
           unnest(generate_series(a, b, interval 1 day)) as d(day)),
o as (select owed.*, case when not coalesce(al.aligned, true) then 'failed' when held.day is null then 'missing' else 'written' end as state
      from owed left join held using (scene, dataset, version, variable, day)
      left join al on al.dataset = owed.dataset and al.version = owed.version and al.variable = owed.daily_source and al.day = owed.day)"""

BACKFILL_CUBES_SQL = _OWED + """
select cast(p.n as integer) as pass_no, cast(date_trunc('month', day) as date) as month, scene, dataset, version, variable,
       count(*) as n_pending, count(*) filter (where state = 'written') as n_written,
       count(*) filter (where state = 'missing') as n_missing, count(*) filter (where state = 'failed') as n_failed
from o, (values (1), (2)) as p(n) where p.n = 1 or state = 'failed' group by all
"""

STORED_INVENTORY_SQL = _OWED + """,
t as (select dataset, version, variable, day, cast(floor(lat / 10) as integer) as ty, cast(floor(lon / 10) as integer) as tx
      from snapped group by all having count(value) > 0),
tc as (select dataset, version, variable, count(*) as n_tiles, count(distinct day) as n_days, min(day) as first_day, max(day) as last_day
       from t group by all),
lc as (select dataset, version, variable, list_sort(list(distinct scene)) as scenes from o where state <> 'failed' group by all)
select dataset, version, variable, coalesce(n_tiles, 0) as n_tiles, coalesce(n_days, 0) as n_days, first_day, last_day,
       coalesce(scenes, []) as scenes
from tc full join lc using (dataset, version, variable)
"""
