"""Comparison of a Spark result with a DuckDB reference query over the same tables.

Rows are compared as plain Python values, so NULL and NaN stay distinct.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("accel_samples", "sleep_events", "test_samples", "trial_samples", "trial_nonwear")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row: tuple):
    return tuple((0, "") if v is None else (1, f"{v:025.9f}" if isinstance(v, (int, float)) and not isinstance(v, bool) else str(v))
                 for v in row)


def compare(left: tuple[list[str], list[tuple]], right: tuple[list[str], list[tuple]],
            key: list[str], max_report: int = 5) -> list[str]:
    """Differences between two results matched on key columns; empty when equal."""
    lcols, lrows = left
    rcols, rrows = right
    if sorted(lcols) != sorted(rcols):
        return [f"columns differ: {lcols} vs {rcols}"]
    order = key + [c for c in lcols if c not in key]
    li = [lcols.index(c) for c in order]
    ri = [rcols.index(c) for c in order]
    a = sorted((tuple(_norm(r[i]) for i in li) for r in lrows), key=_sort_key)
    b = sorted((tuple(_norm(r[i]) for i in ri) for r in rrows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        for c, x, y in zip(order, ra, rb):
            if not _close(x, y):
                problems.append(f"{c}: {x!r} vs {y!r} at {dict(zip(key, ra[:len(key)]))}")
                break
        if len(problems) >= max_report:
            break
    return problems
