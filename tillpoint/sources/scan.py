"""Event-time range scans of any stored tier, pruning partition folders.

A filter on ``timestamp`` prunes no folder by itself, because folders are keyed
by values derived from it (the hot table's ``ym``, the archive's hour folders,
the cold table's event day). Each scan therefore adds the matching predicate on
the folder columns, which Spark applies while listing files, and keeps the
exact time range on the rows, which Parquet statistics use to skip row groups.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.timefns import instant
from tillpoint.sources import archive, history, hot

TIERS = ("hot", "archive", "cold")


def _months(lo: datetime, hi: datetime) -> tuple[int, int]:
    last = hi - timedelta(microseconds=1)
    return lo.year * 100 + lo.month, last.year * 100 + last.month


def scan_tier(
    spark: SparkSession, tier: str, path: str, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Rows of a stored tier with ``start <= timestamp < end``.

    ``tier`` is ``hot`` (month folders), ``archive`` (hour folders) or
    ``cold`` (history; day folders when its layout has them).
    """
    lo, hi = instant(start), instant(end)
    ts = F.col("timestamp")
    in_range = (ts >= F.lit(lo)) & (ts < F.lit(hi))
    if tier == "cold":
        return history.scan_tier(spark, path, lo, hi)
    if tier == "hot":
        first, last = _months(lo, hi)
        df = hot.read_hot(spark, path, with_month=True)
        df = df.where(F.col("ym").between(first, last)).where(in_range)
        return df.drop("ym")
    if tier == "archive":
        last = hi - timedelta(microseconds=1)
        folder = F.concat(*[F.col(c) for c in archive.FOLDER_COLUMNS])
        df = archive.read_archive(spark, path).where(
            folder.between(lo.strftime("%Y%m%d%H"), last.strftime("%Y%m%d%H"))
        )
        return df.where(in_range)
    raise ValueError(f"unknown tier {tier!r}; expected one of {TIERS}")
