"""Fetch-log reports: outcomes, run summaries, error previews and addresses."""
from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import fetch
from gridcube.sources.tables import table
from gridcube.sources.workdir import checkpoint_root

log = logging.getLogger(__name__)


def ingest_outcomes(spark, base):
    """Final fetch outcome of every granule requested for a scene."""
    return fetch.ingest_outcomes(table(spark, base, "fetch_log"))


def preview(spark, base):
    """The first 20 failed attempts per scene and how many more there are."""
    return fetch.preview_errors(table(spark, base, "fetch_log"), 20)


def source_urls(spark, base):
    """Download address of every granule, checked against the logged one."""
    return fetch.source_urls(table(spark, base, "fetch_log"))


def append_runs(summary: DataFrame, path: str) -> None:
    """Append run summaries to the runs table at ``path``."""
    (summary.withColumn("recorded_at", F.current_timestamp())
     .repartition(1).write.mode("append").parquet(path))


def run_failed(summary: DataFrame) -> bool:
    """True when any granule of the summarized runs failed; the job then reports failure."""
    return summary.where(F.col("n_failed") > 0).limit(1).count() > 0


def run_summary(spark, base):
    """Per scene run: granules and days by outcome, timing and first errors.

    The summary is appended to the runs table under the checkpoint folder, and
    the log reports a failed run if any granule failed.
    """
    summary = fetch.run_summary(table(spark, base, "fetch_log"))
    path = f"{checkpoint_root(spark)}/gridcube/runs"
    append_runs(summary, path)
    if run_failed(summary):
        log.error("run failed: some granules could not be fetched; see the column errors of %s", path)
    return summary


_DECIDED = """
decided as (
  select scene, granule_key,
         arg_max(struct_pack(outcome, dates, error), struct_pack(started_at, attempt_id)) as d,
         count(distinct attempt_id) as n_attempts
  from fetch_log group by scene, granule_key)"""

INGEST_OUTCOMES_SQL = f"""
with {_DECIDED}
select scene, granule_key, d.outcome, n_attempts, cast(len(list_distinct(d.dates)) as integer) as n_days,
       case when d.outcome = 'error' then d.error end as last_error
from decided
"""

PREVIEW_SQL = """
with e as (select *, row_number() over (partition by scene order by started_at, attempt_id) as rk,
                  count(*) over (partition by scene) as n
           from fetch_log where outcome = 'error')
select scene, cast(rk as integer) as rank, attempt_id, granule_key, error, greatest(n - 20, 0) as n_more
from e where rk <= 20
"""

SOURCE_URLS_SQL = """
with f as (select scene, granule_key,
                  arg_min(struct_pack(dataset, version, variable, period, dates, url),
                          struct_pack(started_at, attempt_id)) as a
           from fetch_log group by all),
u as (select scene, granule_key, a.url as logged,
             'https://data.example-archive.invalid/' || a.dataset || '/' || a.version || '/' || a.variable || '/'
             || strftime(a.dates[1], '%Y') || '/' || a.dataset || '.' || a.variable || '.'
             || case a.period when 'day' then strftime(a.dates[1], '%Y.%m.%d') when 'month' then strftime(a.dates[1], '%Y.%m') end
             || '.' || case a.period when 'day' then 'tif.gz' when 'month' then 'nc' end as url
      from f)
select scene, granule_key, url, coalesce(url = logged, false) as matches from u
"""

RUN_SUMMARY_SQL = f"""
with {_DECIDED},
c as (select scene, count(*) filter (where d.outcome = 'ok') as n_ok,
             count(*) filter (where d.outcome = 'missing') as n_missing,
             count(*) filter (where d.outcome = 'error') as n_failed from decided group by scene),
dd as (select distinct scene, granule_key, d.outcome as outcome, u.day from decided, unnest(d.dates) as u(day)
       where d.outcome in ('ok', 'missing')),
dc as (select scene, count(*) filter (where outcome = 'ok') as w, count(*) filter (where outcome = 'missing') as m
       from dd group by scene),
t as (select scene, min(started_at) as started, max(finished_at) as finished from fetch_log group by scene),
er as (select scene, list(d.error order by granule_key) as errors from decided where d.outcome = 'error' group by scene)
select c.scene, c.n_ok, c.n_missing, c.n_failed, coalesce(dc.w, 0) as days_written,
       coalesce(dc.m, 0) as days_missing, t.started, t.finished,
       coalesce(er.errors[1:20], []::varchar[]) as errors
from c join t using (scene) left join dc using (scene) left join er using (scene)
"""
