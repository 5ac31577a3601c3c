"""Additive rollups: hourly and per-product-day totals, compaction, reconciliation.

A rollup row holds sums and counts only, so partial rows for one key can be
written independently (per insert, per micro-batch) and summed again on read.
Every aggregate here runs as a partial (map-side) plus final aggregate, so a
hot key such as one busy terminal never lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.money import sum_money

HOURLY_KEY = ("hour", "region", "category")
PRODUCT_KEY = ("date", "product_id", "product_name", "category")
PRODUCT_STORAGE_KEY = ("date", "category", "product_id")


def _measures() -> list:
    return [
        sum_money("total_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).alias("tx_count"),
    ]


def hourly_rollup(tx: DataFrame) -> DataFrame:
    """Revenue, units and row count per UTC hour, region and category."""
    return tx.groupBy(
        F.date_trunc("hour", "timestamp").alias("hour"), "region", "category"
    ).agg(*_measures())


def product_daily_rollup(tx: DataFrame) -> DataFrame:
    """Revenue, units and row count per UTC date, product id, name and category."""
    return tx.groupBy(
        F.to_date("timestamp").alias("date"), "product_id", "product_name", "category"
    ).agg(*_measures())


def minute_region_rollup(tx: DataFrame) -> DataFrame:
    """Revenue and row count per UTC minute and region (live panels)."""
    return tx.groupBy(F.date_trunc("minute", "timestamp").alias("time"), "region").agg(
        sum_money("total_amount").alias("value"), F.count(F.lit(1)).alias("tx_count")
    )


def compact_rollup(
    partials: DataFrame,
    keys: tuple[str, ...],
    measures: tuple[str, ...] = ("revenue", "units_sold", "tx_count"),
    keep_greatest: tuple[str, ...] = (),
) -> DataFrame:
    """Collapse partial rows with equal ``keys`` by summing ``measures``.

    ``keep_greatest`` names non-key columns that keep their greatest value.
    """
    sums = [
        (sum_money(m) if m == "revenue" else F.sum(m).cast("bigint")).alias(m) for m in measures
    ]
    return partials.groupBy(*keys).agg(*[F.max(c).alias(c) for c in keep_greatest], *sums)


def compact_hourly(partials: DataFrame) -> DataFrame:
    """Collapse hourly partial rows with equal keys by summing the measures."""
    return compact_rollup(partials, HOURLY_KEY)


def compact_product(partials: DataFrame) -> DataFrame:
    """Collapse product partial rows on (date, category, product_id).

    The storage key does not include the name, so a product renamed within a
    day keeps one row under its greatest name (code-point order).
    """
    return compact_rollup(partials, PRODUCT_STORAGE_KEY, keep_greatest=("product_name",))


def resum_product(partials: DataFrame) -> DataFrame:
    """Product partial rows re-summed on the full grouping key (id and name)."""
    return compact_rollup(partials, PRODUCT_KEY)


def resum_minutes(partials: DataFrame) -> DataFrame:
    """Minute partial rows re-summed per (time, region)."""
    return partials.groupBy("time", "region").agg(
        sum_money("value").alias("value"), F.sum("tx_count").cast("bigint").alias("tx_count")
    )


def reconcile_rollups(hot: DataFrame, partials: DataFrame) -> DataFrame:
    """Stored hourly rollup against one rebuilt from raw rows, per key.

    Both sides are aggregated before the join, so the join sees one row per key
    and side. Keys present on one side only count 0 on the other.
    """
    raw = hourly_rollup(hot).select(
        *HOURLY_KEY, F.col("revenue").alias("raw_revenue"), F.col("tx_count").alias("raw_tx_count")
    )
    stored = compact_hourly(partials).select(
        *HOURLY_KEY,
        F.col("revenue").alias("rollup_revenue"),
        F.col("tx_count").alias("rollup_tx_count"),
    )
    joined = raw.join(stored, list(HOURLY_KEY), "full_outer")
    zero = F.lit(0).cast("decimal(38,2)")
    raw_rev = F.coalesce("raw_revenue", zero)
    roll_rev = F.coalesce("rollup_revenue", zero)
    raw_n = F.coalesce("raw_tx_count", F.lit(0).cast("bigint"))
    roll_n = F.coalesce("rollup_tx_count", F.lit(0).cast("bigint"))
    return joined.select(
        *HOURLY_KEY,
        raw_rev.alias("raw_revenue"),
        roll_rev.alias("rollup_revenue"),
        raw_n.alias("raw_tx_count"),
        roll_n.alias("rollup_tx_count"),
        (roll_rev - raw_rev).cast("decimal(38,2)").alias("diff_revenue"),
        (roll_n - raw_n).alias("diff_tx_count"),
    )
