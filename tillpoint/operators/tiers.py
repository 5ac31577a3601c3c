"""Hot and cold tiers: conforming, unions, per-tier totals and the federated join.

The hot tier holds recent rows with exact decimal money; the cold tier holds
history with nullable columns and money as doubles. Before the tiers meet, the
cold side is conformed to the hot side's types so sums stay exact.

Two ways of combining them exist, as in the dashboards that read them:

* a bag union (:func:`union_tiers`), where a transaction stored in both tiers
  counts twice, or a bounded union (:func:`union_tiers_bounded`) that takes hot
  rows after a cut-off and cold rows before it so each counts once;
* a federated join (:func:`federated_revenue`): aggregate each tier first, then
  full-outer-join the small per-(region, category) results.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.money import conform_money, sum_money
from tillpoint.functions.timefns import instant
from tillpoint.operators.rollups import hourly_rollup
from tillpoint.schema import MONEY_FIELDS, TEXT_FIELDS, TX_COLUMNS


def hot_columns(hot: DataFrame) -> DataFrame:
    """The eleven shared columns of the hot tier, as stored."""
    return hot.select(*TX_COLUMNS)


def conform_tier(cold: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project a cold tier to the eleven shared columns with hot-tier types.

    ``keep`` names further columns to pass on as they are. Money becomes ``decimal(15,2)`` at the nearest cent (half away from zero);
    text is made valid UTF-8 (invalid bytes become U+FFFD); nulls are kept.
    """
    cols = []
    for name in TX_COLUMNS:
        c = F.col(name)
        if name in MONEY_FIELDS:
            c = conform_money(c)
        elif name in TEXT_FIELDS:
            c = F.make_valid_utf8(c.cast("string"))
        elif name == "quantity":
            c = c.cast("int")
        else:
            c = c.cast("timestamp")
        cols.append(c.alias(name))
    return cold.select(*cols, *keep)


def union_tiers(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Bag union of the hot tier and the conformed cold tier."""
    return hot_columns(hot).unionByName(conform_tier(cold))


def arrivals(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """:func:`union_tiers` with ``arrived_at``, the time each row reached its tier."""
    recent = hot.select(*TX_COLUMNS, F.col("insert_time").alias("arrived_at"))
    older = conform_tier(cold, keep=("committed_at",))
    return recent.unionByName(older.withColumnRenamed("committed_at", "arrived_at"))


def cut_off(as_of: str | datetime, hot_days: int = 1) -> datetime:
    """The instant where the hot tier takes over from the cold tier."""
    return instant(as_of) - timedelta(days=hot_days)


def union_tiers_bounded(
    hot: DataFrame,
    cold: DataFrame,
    as_of: str | datetime,
    hot_days: int = 1,
    total_days: int | None = 30,
) -> DataFrame:
    """Hot rows at or after the cut-off plus cold rows before it.

    ``total_days`` bounds the cold side from below (None for all history).
    The two predicates are complementary, so a row exactly at the cut-off comes
    from the hot side only; rows without a timestamp drop out.
    """
    cut = F.lit(cut_off(as_of, hot_days))
    recent = hot_columns(hot).where(F.col("timestamp") >= cut)
    older = F.col("timestamp") < cut
    if total_days is not None:
        older = older & (F.col("timestamp") >= F.lit(instant(as_of) - timedelta(days=total_days)))
    return recent.unionByName(conform_tier(cold).where(older))


def tier_totals(tier: DataFrame) -> DataFrame:
    """Revenue and row count per (region, category) of one tier."""
    return tier.groupBy("region", "category").agg(
        sum_money("total_amount").alias("revenue"), F.count(F.lit(1)).alias("tx_count")
    )


def both_tier_totals(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """:func:`tier_totals` of each tier, labelled 'hot' and 'cold'."""
    h = tier_totals(hot_columns(hot)).select(F.lit("hot").alias("tier"), "*")
    c = tier_totals(conform_tier(cold)).select(F.lit("cold").alias("tier"), "*")
    return h.unionByName(c)


def federated_revenue(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Per-(region, category) revenue of both tiers, matched by a full outer join.

    Keys match with ``=``, so a null key never matches and each side's
    unmatched groups give their own rows; a missing side counts 0.
    """
    h = tier_totals(hot_columns(hot)).select(
        F.col("region").alias("h_region"),
        F.col("category").alias("h_category"),
        F.col("revenue").alias("h_revenue"),
        F.col("tx_count").alias("h_count"),
    )
    c = tier_totals(conform_tier(cold)).select(
        F.col("region").alias("c_region"),
        F.col("category").alias("c_category"),
        F.col("revenue").alias("c_revenue"),
        F.col("tx_count").alias("c_count"),
    )
    on = (F.col("h_region") == F.col("c_region")) & (F.col("h_category") == F.col("c_category"))
    joined = h.join(c, on, "full_outer")
    zero = F.lit(0).cast("decimal(38,2)")
    realtime = F.coalesce("h_revenue", zero)
    historical = F.coalesce("c_revenue", zero)
    present = F.col("h_count").isNotNull()
    return joined.select(
        F.when(present, F.col("h_region")).otherwise(F.col("c_region")).alias("region"),
        F.when(present, F.col("h_category")).otherwise(F.col("c_category")).alias("category"),
        realtime.alias("revenue_realtime"),
        historical.alias("revenue_historical"),
        (realtime + historical).cast("decimal(38,2)").alias("total_revenue"),
        (F.coalesce("h_count", F.lit(0)) + F.coalesce("c_count", F.lit(0)))
        .cast("bigint")
        .alias("total_transactions"),
    ).orderBy(F.desc("total_revenue"), F.asc_nulls_last("region"), F.asc_nulls_last("category"))


def federated_total_revenue(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """The three-column form of :func:`federated_revenue`."""
    return federated_revenue(hot, cold).select("region", "category", "total_revenue")


def tiered_revenue_by_region(
    hot: DataFrame, cold: DataFrame, as_of: str | datetime, days: int = 30
) -> DataFrame:
    """Revenue and transactions per region over the bounded union, largest first."""
    rows = union_tiers_bounded(hot, cold, as_of, total_days=days)
    return (
        rows.groupBy("region")
        .agg(
            sum_money("total_amount").alias("total_revenue"),
            F.count(F.lit(1)).alias("total_transactions"),
        )
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("region"))
    )


def revenue_trend(
    hot: DataFrame, cold: DataFrame, as_of: str | datetime, days: int = 30
) -> DataFrame:
    """Daily revenue over the last ``days`` days of the bounded union."""
    rows = union_tiers_bounded(hot, cold, as_of, total_days=days)
    return (
        rows.groupBy(F.to_date("timestamp").alias("date"))
        .agg(sum_money("total_amount").alias("revenue"))
        .orderBy("date")
    )


def rebuild_hourly_rollup(hot: DataFrame, cold: DataFrame, as_of: str | datetime) -> DataFrame:
    """The hourly rollup rebuilt from both tiers split at the one-day cut-off.

    All cold history before the cut-off counts, so each transaction counts once.
    """
    rows = union_tiers_bounded(hot, cold, as_of, total_days=None)
    return hourly_rollup(rows)
