"""Order-insensitive comparison of a Spark result with a DuckDB result.

Rows are grouped by their exact (non-float) values; within a group, floats are compared
after sorting, with a relative tolerance, so that rounding noise never decides a match.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import defaultdict

import duckdb

TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "flights", "airports",
          "incidents", "employees", "colleges", "movies", "trades", "quotes", "daily_prices", "readings"]


def duck_rows(sql: str, base: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _exact(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (float, decimal.Decimal)):
        return ("f",)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def _floats(row):
    out = []
    for v in row:
        if isinstance(v, (float, decimal.Decimal)) and not isinstance(v, bool):
            out.append(float(v))
    return out


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def _key(row):
    # Integers that came back as floats on one side are compared as numbers.
    return tuple(_exact(v) for v in row)


def _norm_row(row):
    return [float(v) if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool) else v for v in row]


def assert_same(spark_df, sql: str, base: str):
    s_cols = spark_df.columns
    s_rows = [_norm_row(tuple(r)) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(sql, base)
    d_rows = [_norm_row(r) for r in d_rows]
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    gs, gd = defaultdict(list), defaultdict(list)
    for r in s_rows:
        gs[_key(r)].append(_floats(r))
    for r in d_rows:
        gd[_key(r)].append(_floats(r))
    assert set(gs) == set(gd), (
        f"keys differ; spark only {list(set(gs) - set(gd))[:3]}; duckdb only {list(set(gd) - set(gs))[:3]}")
    for k in gs:
        a = sorted(gs[k], key=lambda x: [v if not math.isnan(v) else math.inf for v in x])
        b = sorted(gd[k], key=lambda x: [v if not math.isnan(v) else math.inf for v in x])
        assert len(a) == len(b), (k, len(a), len(b))
        for x, y in zip(a, b):
            assert all(_close(p, q) for p, q in zip(x, y)), (k, x, y)
