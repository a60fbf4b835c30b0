"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["bar_feed", "zones", "market_days", "instruments", "observations", "return_events"]


def duck_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else ((1, v) if not isinstance(v, float) else (2, round(v, 6))) for v in row)


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between the two results, as messages (empty when equal)."""
    columns = list(spark_df.columns)
    missing = [c for c in columns if c not in duck_df.columns]
    if missing:
        return [f"columns missing from SQL result: {missing}"]
    left = rows(spark_df.toPandas(), columns)
    right = rows(duck_df, columns)
    if len(left) != len(right):
        return [f"row counts differ: spark {len(left)} vs sql {len(right)}"]
    exact = [i for i, c in enumerate(columns) if not any(isinstance(r[i], float) for r in left[:50] + right[:50])]
    order = lambda r: (tuple(_key((r[i],))[0] for i in exact), _key(r))
    left.sort(key=order)
    right.sort(key=order)
    problems = []
    for lr, rr in zip(left, right):
        for c, a, b in zip(columns, lr, rr):
            if not same(a, b, rel):
                problems.append(f"{c}: spark {a!r} vs sql {b!r} in row {lr}")
                break
        if len(problems) >= 5:
            break
    return problems
