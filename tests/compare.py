"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("messages", "actor_events", "landed_lines", "totals_history", "field_specs", "places",
          "launch_options", "events")


def data_dir(name: str) -> str:
    """Folder ``name`` (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def rows_equal(a, b, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
            if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
            if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def diff(spark_df, con, sql: str, rel: float = 1e-9, key_cols: list[str] | None = None) -> list[str]:
    """Differences between a Spark DataFrame and SQL results as multisets of rows.

    Rows are matched on ``key_cols`` (all columns when omitted, with floats
    rounded for matching); floats then compare with relative tolerance ``rel``.
    """
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    ref_df = con.execute(sql).df()
    want = [tuple(_norm(x) for x in row) for row in ref_df[cols].itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in key_cols] if key_cols else list(range(len(cols)))

    def k(row):
        return _key([row[i] for i in idx])

    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != reference {len(want)}")
    gs, ws = sorted(got, key=k), sorted(want, key=k)
    for g, w in zip(gs, ws):
        if not rows_equal(g, w, rel):
            problems.append(f"spark {g} != reference {w}")
            if len(problems) > 5:
                break
    return problems
