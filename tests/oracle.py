"""Compare a Spark result with a DuckDB statement over the same tables."""
from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "datasets", "dataset_variables", "scenes", "hourly_fields", "forecast_cycles",
    "daily_grids", "cube_ledger", "fetch_log", "tile_objects", "empty_markers",
    "run_requests", "query_points",
)


def data_dir(name: str) -> str:
    """Folder of one scale of the test tables, under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((x is None, repr(round(x, 4)) if isinstance(x, float) else repr(x)) for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, base: str, show: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal)."""
    cols = spark_df.columns
    got = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    con = duck(base)
    rel = con.sql(sql)
    want_cols = [c for c in rel.columns]
    if [c.lower() for c in want_cols] != [c.lower() for c in cols]:
        return [f"columns differ: spark {cols} oracle {want_cols}"]
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_sort_key)
    problems = []
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} oracle {len(want)}")
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    if bad:
        problems.append(f"{len(bad)} rows differ")
        for g, w in bad[:show]:
            problems.append(f"  spark  {g}\n  oracle {w}")
    if problems and len(got) != len(want):
        gs, ws = set(got), set(want)
        problems.append(f"  only spark: {list(gs - ws)[:show]}")
        problems.append(f"  only oracle: {list(ws - gs)[:show]}")
    return problems


def compare_in_duckdb(spark_df, sql: str, base: str, scratch: str, digits: int = 4) -> list[str]:
    """Differences for large results, computed inside DuckDB without collecting.

    The Spark rows are written as Parquet under ``scratch``; floating columns
    are rounded to ``digits`` decimals on both sides before a two-way
    ``EXCEPT ALL``.
    """
    path = os.path.join(scratch, "got")
    spark_df.write.mode("overwrite").parquet(path)
    con = duck(base)
    con.execute(f"create view got as select * from read_parquet('{path}/*.parquet')")
    con.execute(f"create view want as {sql}")
    types = dict(con.execute("select column_name, column_type from (describe want)").fetchall())
    cols = spark_df.columns
    if [c.lower() for c in types] != [c.lower() for c in cols]:
        return [f"columns differ: spark {cols} oracle {list(types)}"]

    def proj(c):
        t = types[c].upper()
        return f"round({c}, {digits}) as {c}" if t in ("FLOAT", "DOUBLE") else f'"{c}"'

    sel = ", ".join(proj(c) for c in cols)
    n_got = con.execute("select count(*) from got").fetchone()[0]
    n_want = con.execute("select count(*) from want").fetchone()[0]
    extra = con.execute(f"select count(*) from (select {sel} from got except all select {sel} from want)").fetchone()[0]
    lost = con.execute(f"select count(*) from (select {sel} from want except all select {sel} from got)").fetchone()[0]
    if n_got == n_want and extra == 0 and lost == 0:
        return []
    sample = con.execute(f"select {sel} from got except all select {sel} from want limit 3").fetchall()
    return [f"rows spark {n_got} oracle {n_want}; only spark {extra}; only oracle {lost}; e.g. {sample}"]
