"""Ledger reports: merged state, deltas, gaps, coverage and runs."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcube.operators import audit, fetch, ledger
from gridcube.sources.tables import table
from gridcube.sources.workdir import fresh_dir


def merged(spark: SparkSession, base: str) -> DataFrame:
    return ledger.merge_ledger(table(spark, base, "cube_ledger"))


LEDGER_SCHEMA = ("dataset string, version string, scene string, variable string, day date, "
                 "state string")


def merge_ledger(spark: SparkSession, base: str) -> DataFrame:
    """One state per series and day, written beating missing, saved as the new ledger.

    The merge runs once and is written whole; the saved table is returned.
    """
    path = fresh_dir(spark, "ledger") + "/ledger"
    merged(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def ledger_delta(spark: SparkSession, base: str) -> DataFrame:
    """Ledger entries implied by the deciding fetch attempt of every granule."""
    decided = fetch.deciding_attempts(table(spark, base, "fetch_log"))
    return ledger.ledger_delta(decided)


def gap_days(spark: SparkSession, base: str) -> DataFrame:
    """Days inside each series' written span with no ledger entry."""
    return ledger.gap_days(merged(spark, base))


def coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per series: written span, days written, gaps and missing days."""
    return ledger.coverage(merged(spark, base))


def date_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive written days per series."""
    return ledger.date_runs(merged(spark, base))


def gap_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Each series' gaps as short text ranges."""
    return ledger.gap_ranges(merged(spark, base))


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset with written data: span, variables and scenes."""
    return audit.dataset_summary(merged(spark, base))


MERGE_LEDGER_SQL = """
select dataset, version, scene, variable, day,
       case when bool_or(state = 'written') then 'written' else 'missing' end as state
from cube_ledger group by all
"""

_MERGED = f"with merged as ({MERGE_LEDGER_SQL})"

_SPAN = _MERGED + """,
span as (
  select dataset, version, scene, variable,
         min(day) filter (where state = 'written') as first_day,
         max(day) filter (where state = 'written') as last_day
  from merged group by all)"""

GAP_DAYS_SQL = _SPAN + """
select s.dataset, s.version, s.scene, s.variable, cast(d.day as date) as day
from span s, unnest(generate_series(s.first_day, s.last_day, interval 1 day)) as d(day)
where s.first_day is not null
  and not exists (select 1 from merged m where m.dataset = s.dataset and m.version = s.version
                  and m.scene = s.scene and m.variable = s.variable and m.day = cast(d.day as date))
"""

COVERAGE_SQL = _SPAN + """
select s.dataset, s.version, s.scene, s.variable, s.first_day, s.last_day,
  count(*) filter (where m.state = 'written') as n_written,
  coalesce(cast(s.last_day - s.first_day + 1 as bigint)
    - count(*) filter (where m.state = 'written')
    - count(*) filter (where m.state = 'missing' and m.day between s.first_day and s.last_day), 0)
    as n_gaps,
  count(*) filter (where m.state = 'missing' and m.day between s.first_day and s.last_day)
    as n_missing,
  count(*) filter (where m.state = 'missing') as n_missing_all
from span s join merged m using (dataset, version, scene, variable)
group by s.dataset, s.version, s.scene, s.variable, s.first_day, s.last_day
"""

DATE_RUNS_SQL = _MERGED + """,
w as (select *, day - cast(row_number() over (partition by dataset, version, scene, variable
                                               order by day) as integer) as isl
      from merged where state = 'written')
select dataset, version, scene, variable, min(day) as run_start, max(day) as run_end,
       cast(max(day) - min(day) + 1 as integer) as n_days
from w group by dataset, version, scene, variable, isl
"""

GAP_RANGES_SQL = "with gd as (" + GAP_DAYS_SQL + """),
runs as (
  select dataset, version, scene, variable, min(day) as a, max(day) as b
  from (select *, day - cast(row_number() over (partition by dataset, version, scene, variable
                                                 order by day) as integer) as isl from gd)
  group by dataset, version, scene, variable, isl),
ranked as (
  select *, row_number() over (partition by dataset, version, scene, variable order by a) as rn,
         count(*) over (partition by dataset, version, scene, variable) as n
  from runs)
select dataset, version, scene, variable, cast(max(n) as integer) as n_runs,
  string_agg(case when a = b then strftime(a, '%Y-%m-%d')
                  else strftime(a, '%Y-%m-%d') || ' → ' || strftime(b, '%Y-%m-%d') end,
             ', ' order by rn) filter (where rn <= 3)
  || case when max(n) > 3 then '…' else '' end as ranges
from ranked group by dataset, version, scene, variable
"""

DATASET_SUMMARY_SQL = _MERGED + """
select dataset, version, min(day) as first_day, max(day) as last_day,
       list_sort(list_distinct(list(variable))) as variables, count(distinct scene) as n_scenes
from merged where state = 'written' group by dataset, version
"""

_DECIDED = """
with decided as (
  select scene, granule_key,
         arg_max(struct_pack(dataset, version, variable, outcome, dates, error),
                 struct_pack(started_at, attempt_id)) as d,
         count(distinct attempt_id) as n_attempts
  from fetch_log group by scene, granule_key)
"""

LEDGER_DELTA_SQL = _DECIDED + """
select d.dataset, d.version, scene, d.variable, cast(u.day as date) as day,
       case when bool_or(d.outcome = 'ok') then 'written' else 'missing' end as state
from decided, unnest(d.dates) as u(day)
where d.outcome in ('ok', 'missing')
group by all
"""
