"""Archive audits: status per scene, catalog rows, verify findings, grid spacing."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.operators import audit, cube
from gridcube.plans.common import REPORT_AS_OF, dataset_variables, datasets, scenes
from gridcube.plans.ledger import MERGE_LEDGER_SQL, merged
from gridcube.sources.tables import table
from gridcube.sources.workdir import fresh_dir


def derive_axes(spark: SparkSession, base: str) -> DataFrame:
    """Each scene's grid learned from the first delivered daily field."""
    return cube.derive_axes(table(spark, base, "daily_grids"), scenes(spark, base))


def grid_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Grid spacing per dataset, from the first scene with a learned grid."""
    return audit.grid_resolution(derive_axes(spark, base), scenes(spark, base))


def scene_status(spark: SparkSession, base: str) -> DataFrame:
    """Status of every configured scene and variable on the report date."""
    return audit.scene_status(merged(spark, base), table(spark, base, "cube_ledger"),
                              datasets(spark, base), dataset_variables(spark, base),
                              scenes(spark, base), REPORT_AS_OF)


def catalog_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset variable: scenes by status, span and a completeness label."""
    return audit.catalog_rollup(scene_status(spark, base))


def catalog_table(spark: SparkSession, base: str) -> DataFrame:
    """One catalog row per scene and variable with written data."""
    return audit.catalog_table(merged(spark, base), datasets(spark, base),
                               dataset_variables(spark, base), scenes(spark, base),
                               grid_resolution(spark, base), REPORT_AS_OF)


def health_findings(spark: SparkSession, base: str) -> DataFrame:
    """Verify report: findings and repair ranges per series with a ledger."""
    return audit.health_findings(merged(spark, base), datasets(spark, base), REPORT_AS_OF)


CATALOG_SCHEMA = ("dataset string, version string, variable string, units string, scene string, "
                  "bbox string, resolution_deg double, first_day date, last_day date, "
                  "n_days bigint, gaps bigint, status string")


def write_catalog(rows: DataFrame, csv_path: str, json_path: str) -> None:
    """Write the catalog flat as CSV with a header and nested as JSON.

    The nested document holds, per (dataset, version), a map from scene to its
    box and a map from variable to units, span, days, gaps and status.  Both
    outputs are replaced whole.
    """
    rows.repartition(1).write.mode("overwrite").option("header", True).csv(csv_path)
    per_scene = (rows.groupBy("dataset", "version", "scene")
                 .agg(F.first("bbox").alias("bbox"),
                      F.map_from_entries(F.collect_list(F.struct(
                          "variable", F.struct("units", "first_day", "last_day", "n_days",
                                               "gaps", "status")))).alias("variables")))
    nested = (per_scene.groupBy("dataset", "version")
              .agg(F.map_from_entries(F.collect_list(F.struct(
                  "scene", F.struct("bbox", "variables")))).alias("scenes")))
    nested.write.mode("overwrite").json(json_path)


def export_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Write the catalog (CSV and nested JSON) and return the flat rows read back."""
    out = fresh_dir(spark, "catalog")
    write_catalog(catalog_table(spark, base), f"{out}/catalog_csv", f"{out}/catalog_json")
    return (spark.read.schema(CATALOG_SCHEMA).option("header", True)
            .option("dateFormat", "yyyy-MM-dd").csv(f"{out}/catalog_csv"))


_M = f"merged as ({MERGE_LEDGER_SQL})"

_COV = f"""
{_M},
span as (select dataset, version, scene, variable,
           min(day) filter (where state = 'written') as first_day,
           max(day) filter (where state = 'written') as last_day,
           count(*) filter (where state = 'written') as n_written
         from merged group by all),
cov as (select s.*, coalesce(cast(s.last_day - s.first_day + 1 as bigint) - s.n_written
            - (select count(*) from merged m where m.dataset = s.dataset and m.version = s.version
               and m.scene = s.scene and m.variable = s.variable and m.state = 'missing'
               and m.day between s.first_day and s.last_day), 0) as n_gaps
        from span s)"""

SCENE_STATUS_SQL = f"""
with {_COV},
ds as (select distinct dataset, version, lag_days from datasets),
logged as (select distinct dataset, version, scene from cube_ledger)
select v.dataset, v.version, v.variable, sc.scene,
  case when c.first_day is null and sc.kind = 'index' and l.scene is null then 'na'
       when c.first_day is null then 'empty'
       when c.n_gaps = 0 and (date '{REPORT_AS_OF}' - ds.lag_days) - c.last_day <= 90 then 'ok'
       else 'partial' end as status,
  c.first_day, c.last_day
from scenes sc cross join (select distinct dataset, version, variable from dataset_variables) v
left join cov c on c.dataset = v.dataset and c.version = v.version and c.variable = v.variable
                and c.scene = sc.scene
left join ds on ds.dataset = v.dataset and ds.version = v.version
left join logged l on l.dataset = v.dataset and l.version = v.version and l.scene = sc.scene
"""

CATALOG_ROLLUP_SQL = f"""
select dataset, version, variable,
  count(*) filter (where status = 'ok') as n_ok,
  count(*) filter (where status = 'partial') as n_partial,
  count(*) filter (where status = 'empty') as n_empty,
  min(first_day) as first_day, max(last_day) as last_day,
  case when count(*) filter (where status = 'ok') = count(*) filter (where status in ('ok', 'partial', 'empty'))
       then 'complete'
       when count(*) filter (where status in ('ok', 'partial')) > 0 then 'in_progress'
       else 'pending' end as label
from ({SCENE_STATUS_SQL}) group by all
"""

_FIRST_FIELD_CELLS = """
ff as (select dataset, version, min({'day': day, 'variable': variable}) as f
       from daily_grids group by all),
cells as (select distinct g.dataset, g.version, g.lat, g.lon from daily_grids g join ff
          on g.dataset = ff.dataset and g.version = ff.version and g.day = ff.f.day
          and g.variable = ff.f.variable)"""

DERIVE_AXES_SQL = f"""
with {_FIRST_FIELD_CELLS},
inscene as (select c.*, s.scene from cells c join scenes s
            on c.lat between s.south and s.north
            and (case when c.lon >= 180 then c.lon - 360 else c.lon end) between s.west and s.east),
ax as (select distinct dataset, version, scene, 'lat' as axis, lat as coord from inscene
       union select distinct dataset, version, scene, 'lon', lon from inscene)
select dataset, version, scene, axis,
       cast(row_number() over (partition by dataset, version, scene, axis order by coord) - 1 as integer) as idx,
       coord
from ax
"""

GRID_RESOLUTION_SQL = f"""
with a as ({DERIVE_AXES_SQL}),
steps as (select dataset, version, scene,
                 abs(max(coord) filter (where idx = 1) - max(coord) filter (where idx = 0)) as step
          from a where axis = 'lat' and idx in (0, 1) group by all having count(*) = 2)
select dataset, version, arg_min(s.scene, sc.scene_id) as scene,
       round_even(arg_min(step, sc.scene_id), 3) as resolution_deg
from steps s join scenes sc using (scene) group by dataset, version
"""

CATALOG_TABLE_SQL = f"""
with {_COV},
res as ({GRID_RESOLUTION_SQL})
select c.dataset, c.version, c.variable, v.units, c.scene,
  concat_ws(',', cast(sc.west as varchar), cast(sc.south as varchar), cast(sc.east as varchar),
            cast(sc.north as varchar)) as bbox,
  res.resolution_deg, c.first_day, c.last_day, c.n_written as n_days, c.n_gaps as gaps,
  case when c.n_gaps = 0 and (date '{REPORT_AS_OF}' - d.lag_days) - c.last_day <= 90
       then 'complete' else 'partial' end as status
from cov c
join (select distinct dataset, version, variable, units from dataset_variables) v using (dataset, version, variable)
join scenes sc using (scene)
left join (select distinct dataset, version, lag_days from datasets) d using (dataset, version)
left join res using (dataset, version)
where c.n_written > 0
"""

EXPORT_CATALOG_SQL = CATALOG_TABLE_SQL

HEALTH_FINDINGS_SQL = f"""
with {_COV},
gd as (select c.dataset, c.version, c.scene, c.variable, cast(d.day as date) as day
       from cov c, unnest(generate_series(c.first_day, c.last_day, interval 1 day)) as d(day)
       where c.first_day is not null
         and not exists (select 1 from merged m where m.dataset = c.dataset and m.version = c.version
                         and m.scene = c.scene and m.variable = c.variable
                         and m.day = cast(d.day as date))),
gr as (select dataset, version, scene, variable, min(day) as g0, max(day) as g1 from gd group by all),
s as (select c.*, gr.g0, gr.g1, (date '{REPORT_AS_OF}' - d.lag_days) - c.last_day as late
      from cov c left join gr using (dataset, version, scene, variable)
      left join (select distinct dataset, version, lag_days from datasets) d using (dataset, version)),
f as (
  select dataset, version, scene, variable, 'no_data' as finding, 0 as n,
         null::date as repair_start, null::date as repair_end from s where n_written = 0
  union all
  select dataset, version, scene, variable, 'gaps', n_gaps, g0, g1 from s where n_gaps > 0
  union all
  select dataset, version, scene, variable, 'incomplete', late, last_day + 1, null from s where late > 90
  union all
  select dataset, version, scene, variable, 'late', late, last_day + 1, null from s where late > 3 and late <= 90)
select dataset, version, scene, variable, finding, cast(n as integer) as n, repair_start, repair_end from f
union all
select dataset, version, scene, variable, 'healthy', 0, null, null from s
where not exists (select 1 from f where f.dataset = s.dataset and f.version = s.version
                  and f.scene = s.scene and f.variable = s.variable)
"""
