"""Multiset comparison of Spark results with DuckDB results or Python rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("weather_messages", "reading_log", "alert_log", "city_metrics")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(items) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in items)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.sql(sql)
    return list(rel.columns), rows(rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows(df.collect())


def assert_same(df, folder: str, sql: str):
    got_cols, got = spark_rows(df)
    want_cols, want = duckdb_rows(folder, sql)
    assert got_cols == want_cols
    missing, extra = want - got, got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
