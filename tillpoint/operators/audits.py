"""Data-quality audits of the tiers: retried duplicates and tier overlap.

Producers retry, and nothing enforces a unique transaction id, so a retried
transaction is stored twice in the hot tier. The cold tier is loaded from the
same topic, so recent transactions can sit in both tiers and count twice in a
bag union. These reports measure both effects so the cut-off and the loads can
be checked, and :func:`unique_transactions` keeps one copy of each transaction.
:func:`audit_till_prices` finds tills that charge wrong amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.money import SUM_MONEY
from tillpoint.operators.tiers import conform_tier
from tillpoint.schema import TX_COLUMNS


def duplicate_transactions(hot: DataFrame) -> DataFrame:
    """Transaction ids stored more than once, with copies and arrival span.

    One aggregate per id; a dominant id (such as the empty id of default rows)
    is combined map-side before the shuffle.
    """
    return (
        hot.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("insert_time").alias("first_insert_time"),
            F.max("insert_time").alias("last_insert_time"),
        )
        .where(F.col("copies") > 1)
        .orderBy(F.desc("copies"), F.asc("transaction_id"))
    )


def tier_overlap(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Per UTC event date of the hot tier: distinct ids and how many are also cold.

    Both sides are reduced to distinct ids before the join, so every join key
    occurs once per side and no id can concentrate rows in one task.
    """
    hot_ids = hot.select(F.to_date("timestamp").alias("date"), "transaction_id").distinct()
    cold_ids = (
        cold.where(F.col("transaction_id").isNotNull())
        .select("transaction_id")
        .distinct()
        .withColumn("in_cold", F.lit(True))
    )
    joined = hot_ids.join(cold_ids, "transaction_id", "left")
    return (
        joined.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("hot_ids"),
            F.count_if(F.col("in_cold").isNotNull()).alias("also_cold"),
        )
        .withColumn("overlap_share", F.col("also_cold") / F.col("hot_ids"))
        .orderBy("date")
    )


def unique_transactions(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Both tiers as one table that holds each transaction id once.

    Of several copies the hot ones go first, then the earliest arrival, then the
    smallest row with nulls last. ``copies`` counts the rows with that id, and
    ``tier`` tells where the kept one lies. Rows without an id (null or empty)
    can't be matched and all stay; they bypass the shuffle, so their number
    doesn't matter.
    """
    arrival = "_arrival"
    rows = hot.select(F.lit("hot").alias("tier"), F.col("insert_time").alias(arrival), *TX_COLUMNS).unionByName(
        conform_tier(cold, keep=("committed_at",)).withColumnRenamed("committed_at", arrival).withColumn("tier", F.lit("cold"))
    )
    named = F.coalesce(F.col("transaction_id") != "", F.lit(False))
    # Nulls sort first in a struct, so each column follows its own null flag.
    order = [F.col("tier") == "cold", F.col(arrival)]
    for name in TX_COLUMNS[1:]:
        order += [F.col(name).isNull(), F.col(name).alias(name)]
    best = rows.where(named).groupBy("transaction_id").agg(
        F.min(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)], F.col("tier").alias("tier"))).alias("_best"),
        F.count(F.lit(1)).alias("copies"),
    )
    values = [F.col(f"_best._{2 * i + 3}").alias(name) for i, name in enumerate(TX_COLUMNS[1:])]
    single = rows.where(~named).select(*TX_COLUMNS, "tier", F.lit(1).cast("bigint").alias("copies"))
    return best.select("transaction_id", *values, "_best.tier", "copies").unionByName(single)


def audit_till_prices(hot: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per till: wrong line totals, the amount overcharged, unknown products, prices off the band.

    A till without faults has a row too. Both ends of a product's price band are
    inside it.
    """
    bands = catalog.select("product_id", "min_price", "max_price")
    lines = hot.select("pos_id", "product_id", "quantity", "unit_price", "total_amount").join(bands, "product_id", "left")
    excess = F.col("total_amount") - F.col("quantity") * F.col("unit_price")
    inside = F.col("unit_price").between(F.col("min_price"), F.col("max_price"))
    return lines.groupBy("pos_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(excess != 0).alias("wrong_totals"),
        F.sum(excess).cast(SUM_MONEY).alias("overcharged"),
        F.count_if(F.col("min_price").isNull()).alias("unknown_products"),
        F.count_if(~inside).alias("off_band"),
    )
