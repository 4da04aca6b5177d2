"""Order-insensitive comparison of a Spark result with a DuckDB result.

Rows are compared as multisets.  Exact values (text, integers, decimals,
dates, times) must be equal; floating-point values must agree within a
relative tolerance, since engines sum doubles in different orders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict

import duckdb


def duckdb_rows(sql: str, folder: str, tables) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None or isinstance(v, (bool, int, str, float)):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    exact = tuple(None if isinstance(v, float) else _norm(v) for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _sort_key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def diff(spark_rows, duck_rows, rel_tol: float = 1e-9, limit: int = 5) -> str:
    """Empty when the results agree, else a short description of the difference."""
    groups_a, groups_b = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, f = _split(r)
        groups_a[k].append(f)
    for r in duck_rows:
        k, f = _split(r)
        groups_b[k].append(f)
    bad = []
    for k in set(groups_a) | set(groups_b):
        fa, fb = sorted(groups_a.get(k, [])), sorted(groups_b.get(k, []))
        if len(fa) != len(fb) or any(
            not all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12)) for x, y in zip(ra, rb))
            for ra, rb in zip(fa, fb)
        ):
            bad.append((k, fa[:2], fb[:2]))
    if not bad:
        return ""
    bad.sort(key=lambda t: _sort_key(t[0]))
    return f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; differing groups (exact part, spark floats, duckdb floats): {bad[:limit]}"
