"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("raw_orders", "raw_order_csv", "business_rules")


def data_dir(scale: str) -> str:
    """The folder of one scale factor, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}") + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return normalize(float(value))
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(ref_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return (
        f"{sum(a.values())} spark rows vs {sum(b.values())} reference rows\n"
        f"only in spark: {only_spark}\nonly in reference: {only_ref}"
    )
