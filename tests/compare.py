"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "book_orders",
    "customer_profiles",
    "book_changes",
    "user_changes",
    "snack_products",
    "ride_days",
    "region",
]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    return v


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [norm(r) for r in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> list[tuple]:
    return [norm(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
