"""Semantic metrics: named measures by named dimensions over both tiers.

A measure is a named aggregate expression and a dimension a named column, so a
question such as "revenue and average basket by region for dairy" becomes one
``where`` / ``groupBy`` / ``agg`` that Catalyst plans like any other query.

Measures over raw rows:

* ``revenue``            sum of ``total_amount``
* ``units_sold``         sum of ``quantity``
* ``transaction_count``  rows (not distinct transaction ids)
* ``avg_basket_size``    sum of non-null ``total_amount`` over their count

Only sums and counts are additive, so :func:`metric_preaggregate` stores those
and :func:`query_preaggregate` derives every measure, the mean included, from
them; answers from the pre-aggregate equal answers from raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.money import sum_money
from tillpoint.functions.timefns import instant, truncate


def _avg_basket(total: Column, count: Column) -> Column:
    return F.try_divide(total.cast("double"), count.cast("double"))


MEASURES = {
    "revenue": lambda: sum_money("total_amount"),
    "units_sold": lambda: F.sum("quantity").cast("bigint"),
    "transaction_count": lambda: F.count(F.lit(1)),
    "avg_basket_size": lambda: _avg_basket(F.sum("total_amount"), F.count("total_amount")),
}

DIMENSIONS = {
    "region": "region",
    "category": "category",
    "store_type": "store_type",
    "product_name": "product_name",
    "timestamp": "timestamp",
}

# The same measures and dimensions under their camel-case semantic names.
ALIASES = {
    "unitsSold": "units_sold",
    "transactionCount": "transaction_count",
    "avgBasketSize": "avg_basket_size",
    "storeType": "store_type",
    "productName": "product_name",
}

# Measures answered from a pre-aggregate's stored sums and counts.
PREAGG_MEASURES = {
    "revenue": lambda: sum_money("revenue"),
    "units_sold": lambda: F.sum("units_sold").cast("bigint"),
    "transaction_count": lambda: F.sum("transaction_count").cast("bigint"),
    "avg_basket_size": lambda: _avg_basket(F.sum("revenue"), F.sum("amount_count")),
}


def _measure_cols(names: Sequence[str], table: dict) -> list[Column]:
    unknown = [m for m in names if ALIASES.get(m, m) not in table]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; known: {sorted(table)}")
    return [table[ALIASES.get(m, m)]().alias(m) for m in names]


def _dimension_cols(names: Sequence[str]) -> list[Column]:
    unknown = [d for d in names if ALIASES.get(d, d) not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown dimensions {unknown}; known: {sorted(DIMENSIONS)}")
    return [F.col(DIMENSIONS[ALIASES.get(d, d)]).alias(d) for d in names]


def metric_query(
    tx: DataFrame,
    measures: Sequence[str],
    dimensions: Sequence[str] = (),
    where: Column | str | None = None,
) -> DataFrame:
    """Named measures grouped by named dimensions, after an optional filter."""
    rows = tx if where is None else tx.where(where)
    return rows.groupBy(*_dimension_cols(dimensions)).agg(*_measure_cols(measures, MEASURES))


def metric_by_time(
    tx: DataFrame,
    measures: Sequence[str],
    grain: str = "day",
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Measures per time bucket of the chosen grain (second to year) and dimensions."""
    return tx.groupBy(
        truncate(grain, "timestamp").alias("time"), *_dimension_cols(dimensions)
    ).agg(*_measure_cols(measures, MEASURES))


def metric_ratio(
    tx: DataFrame,
    numerator: str = "revenue",
    denominator: str = "transaction_count",
    dimensions: Sequence[str] = ("region",),
    name: str = "avg_basket",
) -> DataFrame:
    """A measure built from measures: numerator / denominator, null when 0 or null."""
    grouped = metric_query(tx, [numerator, denominator], dimensions)
    ratio = F.try_divide(
        F.col(numerator).cast("double"),
        F.nullif(F.col(denominator).cast("double"), F.lit(0.0)),
    )
    return grouped.withColumn(name, ratio)


def _single_value(tx: DataFrame, measure: str, as_of: str | datetime) -> DataFrame:
    return tx.agg(MEASURES[measure]().alias("value")).select(
        F.lit(instant(as_of)).alias("time"), "value"
    )


def metric_revenue(tx: DataFrame, as_of: str | datetime) -> DataFrame:
    """All-time revenue; null when no amount exists."""
    return _single_value(tx, "revenue", as_of)


def metric_transactions(tx: DataFrame, as_of: str | datetime) -> DataFrame:
    """All-time row count."""
    return _single_value(tx, "transaction_count", as_of)


def metric_avg_basket(tx: DataFrame, as_of: str | datetime) -> DataFrame:
    """All-time mean line amount, unrounded; a mean over rows, not of groups."""
    return _single_value(tx, "avg_basket_size", as_of)


def metric_units(tx: DataFrame, as_of: str | datetime) -> DataFrame:
    """All-time units sold; null when no quantity exists."""
    return _single_value(tx, "units_sold", as_of)


def metric_revenue_by(tx: DataFrame, dimension: str) -> DataFrame:
    """Revenue per value of one dimension as (metric, value), largest first."""
    return (
        metric_query(tx, ["revenue"], [dimension])
        .select(F.col(dimension).alias("metric"), F.col("revenue").alias("value"))
        .orderBy(F.desc("value"), F.asc_nulls_last("metric"))
    )


def metric_revenue_by_category(tx: DataFrame) -> DataFrame:
    return metric_revenue_by(tx, "category")


def metric_revenue_by_region(tx: DataFrame) -> DataFrame:
    return metric_revenue_by(tx, "region")


PREAGG_DIMENSIONS = ("region", "category", "store_type", "product_name")


def metric_preaggregate(
    tx: DataFrame,
    dimensions: Sequence[str] = PREAGG_DIMENSIONS,
    grain: str = "hour",
) -> DataFrame:
    """Additive measures per time bucket and dimensions: sums and counts only."""
    return tx.groupBy(
        truncate(grain, "timestamp").alias(grain), *_dimension_cols(dimensions)
    ).agg(
        sum_money("total_amount").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.count("total_amount").alias("amount_count"),
    )


def query_preaggregate(
    pre: DataFrame,
    measures: Sequence[str],
    dimensions: Sequence[str] = (),
    where: Column | str | None = None,
    grain: str | None = None,
) -> DataFrame:
    """Answer :func:`metric_query` from an hourly pre-aggregate instead of raw rows.

    Names may be given in any spelling that :func:`metric_query` takes. With a
    ``grain`` (hour, day, month...) rows are also grouped into ``time`` buckets.
    """
    rows = pre if where is None else pre.where(where)
    buckets = [truncate(grain, "hour").alias("time")] if grain else []
    return rows.groupBy(*buckets, *[F.col(ALIASES.get(d, d)).alias(d) for d in dimensions]).agg(
        *_measure_cols(measures, PREAGG_MEASURES)
    )
