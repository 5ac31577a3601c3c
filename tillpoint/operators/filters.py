"""Time predicates of the dashboards, written as plain ranges on the raw column.

A range on ``timestamp`` (not a function of it) is what Catalyst pushes into the
Parquet scan, so these filters skip row groups by their min/max statistics.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.timefns import day_bounds, instant


def filter_day(tx: DataFrame, as_of: str | datetime, col: str = "timestamp") -> DataFrame:
    """Rows on as_of's UTC calendar day, including rows after as_of."""
    start, end = day_bounds(as_of)
    ts = F.col(col)
    return tx.where((ts >= F.lit(start)) & (ts < F.lit(end)))


def filter_since_day_start(
    rollup: DataFrame, as_of: str | datetime, col: str = "hour"
) -> DataFrame:
    """Rows from midnight UTC of as_of's day onward, with no upper bound."""
    start, _ = day_bounds(as_of)
    return rollup.where(F.col(col) >= F.lit(start))


def filter_time_range(
    tx: DataFrame, start: str | datetime, end: str | datetime, col: str = "timestamp"
) -> DataFrame:
    """Rows with ``start <= timestamp <= end``, both ends included."""
    ts = F.col(col)
    return tx.where((ts >= F.lit(instant(start))) & (ts <= F.lit(instant(end))))
