"""Compare a Spark result with the reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("checkins", "members", "export_lines", "risk_scores", "importance_snapshots", "run_metadata")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm_value(v) for v in r) for r in sdf.collect()]
    return sdf.columns, sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_norm_value(v) for v in r) for r in res.fetchall()]
    return cols, sorted(rows, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def diff(sdf, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the first differences."""
    s_cols, s_rows = spark_rows(sdf)
    d_cols, d_rows = duck_rows(con, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    if s_rows == d_rows:
        return None
    s_set, d_set = pd.Series(s_rows, dtype=object), pd.Series(d_rows, dtype=object)
    only_s = [r for r in s_rows if r not in set(d_rows)][:limit]
    only_d = [r for r in d_rows if r not in set(s_rows)][:limit]
    return f"rows differ: spark={len(s_set)} duckdb={len(d_set)}; only spark {only_s}; only duckdb {only_d}"
