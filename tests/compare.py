"""Order-insensitive comparison of Spark results with reference results."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = (
    "pos_messages",
    "pos_hot",
    "pos_history",
    "hourly_partials",
    "product_partials",
    "product_catalog",
    "sale_requests",
    "consumer_commits",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6) if v != v.to_integral_value() or True else float(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def first_difference(a: list[tuple], b: list[tuple]) -> str:
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    only_a = [r for r in sa if r not in sb][:3]
    only_b = [r for r in sb if r not in sa][:3]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
