"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

VIEWS = ("order_messages", "fact_orders", "dim_customer", "dim_product", "dim_date", "holidays")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    return ("v", v)


def _key(row):
    return tuple((x is None, str(_norm(x))) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(a, (bytes, bytearray, memoryview)):
        return bytes(a) == bytes(b)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, float_cols: tuple[str, ...] = ()):
    cols, want = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(want), (len(got), len(want))
    fidx = {cols.index(c) for c in float_cols if c in cols}

    def sortkey(row):
        return tuple((x is None, str(_norm(x))) for i, x in enumerate(row) if i not in fidx)

    got_s = sorted(got, key=sortkey)
    want_s = sorted(want, key=sortkey)
    bad = [(g, w) for g, w in zip(got_s, want_s) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, bad[:5]
