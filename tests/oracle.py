"""Helpers that run a reference SQL query in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["invoices", "invoice_payments", "invoice_changes", "landing_lines", "model_runs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    try:
        import datetime as dt

        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    except Exception:
        pass
    if pd.isna(v) if not isinstance(v, (tuple, list, dict)) else False:
        return None
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _sortable(r):
    out = []
    for v in r:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, keys: list[str] | None = None, rel=1e-9):
    """Assert the Spark DataFrame equals the SQL result (same columns, same multiset of rows)."""
    cols = spark_df.columns
    got = _rows([tuple(r) for r in spark_df.collect()])
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = _rows(res.fetchall())
    assert [c.lower() for c in cols] == [c.lower() for c in want_cols], (cols, want_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def kf(r):
        return _sortable([r[i] for i in idx])

    got.sort(key=kf)
    want.sort(key=kf)
    for g, w in zip(got, want):
        for name, a, b in zip(cols, g, w):
            assert same_value(a, b, rel=rel), f"column {name}: spark={a!r} sql={b!r}\nrow spark={g}\nrow sql={w}"
