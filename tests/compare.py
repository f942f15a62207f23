"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("customers", "shop_orders", "order_items", "order_payments", "order_reviews",
          "products", "sellers", "geolocation", "category_names")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(df, con, sql, key=None, tol=1e-6):
    """Spark result equals the SQL result as a multiset of rows (matched by ``key`` if given)."""
    cols, got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key:
        ki = [cols.index(k) for k in key]
        gmap = {tuple(r[i] for i in ki): r for r in got}
        assert len(gmap) == len(got), "duplicate keys in result"
        for w in want:
            k = tuple(w[i] for i in ki)
            assert k in gmap, f"missing key {k}"
            g = gmap[k]
            for c, a, b in zip(cols, g, w):
                assert _close(a, b, tol), f"key {k} column {c}: {a!r} != {b!r}"
    else:
        def sort_key(r):
            return tuple((x is None, str(x)) for x in r)
        for g, w in zip(sorted(got, key=sort_key), sorted(want, key=sort_key)):
            for c, a, b in zip(cols, g, w):
                assert _close(a, b, tol), f"column {c}: {a!r} != {b!r} in {g} vs {w}"
