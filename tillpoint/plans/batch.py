"""Batch reports over a folder of tables.

Each job takes ``(spark, folder, ...)``: ``folder`` holds the Parquet tables by
name (``pos_hot``, ``pos_history``, ``hourly_partials``...). Jobs read only the
tables they need, with declared schemas, and return a lazy DataFrame; Catalyst
prunes columns and pushes time predicates into the scans.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import audits, filters, forecast, kpis, metrics, pricing, rollups, tiers
from tillpoint.operators.quality import (
    BLOCK_SIZE,
    BROKEN_BUDGET,
    check_broken_budget,
    flag_broken,
)
from tillpoint.operators.quality import stamp_insert_time as _stamp
from tillpoint.plans import defaults as D
from tillpoint.schema import TX_COLUMNS
from tillpoint.session import work_dir
from tillpoint.sources import envelope, store
from tillpoint.sources.tables import read_table, spread


def _hot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pos_hot")


def _cold(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pos_history")


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hourly_partials")


def _cube(spark: SparkSession, folder: str) -> DataFrame:
    """Input of the semantic metrics: hot rows plus conformed cold rows."""
    return tiers.union_tiers(_hot(spark, folder), _cold(spark, folder))


# Messages.


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "pos_messages"))


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient decode of every topic message, keyed by partition and offset."""
    return envelope.decode_envelope(_messages(spark, folder))


def decode_envelope_strict(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Strict decode of every topic message with ``accepted`` and ``error``.

    Rejected messages are written to the folder ``accepted=false`` of the output.
    """
    strict = envelope.decode_envelope_strict(_messages(spark, folder))
    return store.write_routed(strict, "accepted", store_dir or work_dir(spark, "decode_envelope_strict"))


def validate_transactions(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Field and enum validation of every valid-JSON message.

    Valid records are written typed to the folder ``valid=true`` of the output,
    invalid ones with their failing fields to ``valid=false``.
    """
    checked = envelope.validate_transactions(_messages(spark, folder))
    routed = store.write_routed(checked, "valid", store_dir or work_dir(spark, "validate_transactions"))
    return routed.select("msg_partition", "msg_offset", "valid", "errors")


def split_broken(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Broken-JSON flags of every message; fails when a block is over budget.

    Messages are written once, broken ones set aside in the folder
    ``broken=true`` of the output, and the budget is checked on what was written
    before anything is returned.
    """
    flagged = store.write_routed(
        flag_broken(_messages(spark, folder)), "broken", store_dir or work_dir(spark, "split_broken")
    )
    block = F.floor(F.col("msg_offset") / F.lit(BLOCK_SIZE))
    check_broken_budget(flagged, [F.col("msg_partition"), block], BROKEN_BUDGET)
    return flagged.select("msg_partition", "msg_offset", "broken")


def encode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every hot row encoded as a wire envelope."""
    return envelope.encode_envelope(_hot(spark, folder))


def stamp_insert_time(
    spark: SparkSession, folder: str, now: str | datetime = D.REPLAY_NOW
) -> DataFrame:
    """Hot rows re-stamped with an injected arrival clock."""
    return _stamp(_hot(spark, folder).select(*TX_COLUMNS), now)


def consumer_backlog(spark: SparkSession, folder: str, limit: int = 10000) -> DataFrame:
    """Backlog per consumer group and topic partition, flagged above ``limit``."""
    return kpis.consumer_backlog(
        read_table(spark, folder, "pos_messages"),
        read_table(spark, folder, "consumer_commits"),
        limit,
    )


# Filters.


def filter_day(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return filters.filter_day(_hot(spark, folder), as_of)


def filter_since_day_start(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return filters.filter_since_day_start(_hourly(spark, folder), as_of)


def filter_time_range(
    spark: SparkSession, folder: str, start: str = D.LAST_HOUR[0], end: str = D.LAST_HOUR[1]
) -> DataFrame:
    return filters.filter_time_range(_hot(spark, folder), start, end)


# Rollups and benchmark pairs.


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.hourly_rollup(_hot(spark, folder))


def product_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.product_daily_rollup(_hot(spark, folder))


def count_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.count_transactions(_hot(spark, folder))


def count_from_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.count_from_rollup(_hourly(spark, folder))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_by_region(_hot(spark, folder))


def revenue_by_region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_by_region_rollup(_hourly(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_by_category(_hot(spark, folder))


def sales_by_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_by_category_rollup(_hourly(spark, folder))


def reconcile_rollups(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.reconcile_rollups(_hot(spark, folder), _hourly(spark, folder))


# Live dashboard panels.


def revenue_today(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return kpis.revenue_today(_hourly(spark, folder), as_of)


def transactions_today(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return kpis.transactions_today(_hot(spark, folder), as_of)


def avg_basket_today(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return kpis.avg_basket_today(_hot(spark, folder), as_of)


def units_today(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return kpis.units_today(_hot(spark, folder), as_of)


def revenue_per_minute_by_region(
    spark: SparkSession, folder: str, start: str = D.REPORT_DAY[0], end: str = D.REPORT_DAY[1]
) -> DataFrame:
    return kpis.revenue_per_minute_by_region(_hot(spark, folder), start, end)


def revenue_by_category_today(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return kpis.revenue_by_category_today(_hot(spark, folder), as_of)


def transactions_per_minute(
    spark: SparkSession, folder: str, start: str = D.REPORT_DAY[0], end: str = D.REPORT_DAY[1]
) -> DataFrame:
    return kpis.transactions_per_minute(_hot(spark, folder), start, end)


def transactions_per_second(
    spark: SparkSession, folder: str, start: str = D.FIRST_HOUR[0], end: str = D.FIRST_HOUR[1]
) -> DataFrame:
    return kpis.transactions_per_second(_hot(spark, folder), start, end)


def top_products_by_revenue(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return kpis.top_products_by_revenue(_hot(spark, folder), as_of)


def latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.latest_transactions(_hot(spark, folder))


def top_products(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return kpis.top_products(read_table(spark, folder, "product_partials"), as_of)


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_share(_hot(spark, folder), "category")


def ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.ingest_lag(_hot(spark, folder))


def lag_breaches(spark: SparkSession, folder: str, threshold_s: float = 30) -> DataFrame:
    return kpis.lag_breaches(_hot(spark, folder), threshold_s)


# Tiers.


def conform_tier(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.conform_tier(_cold(spark, folder))


def union_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return _cube(spark, folder)


def union_tiers_bounded(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return tiers.union_tiers_bounded(_hot(spark, folder), _cold(spark, folder), as_of)


def tier_totals(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.both_tier_totals(_hot(spark, folder), _cold(spark, folder))


def federated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.federated_revenue(_hot(spark, folder), _cold(spark, folder))


def federated_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.federated_total_revenue(_hot(spark, folder), _cold(spark, folder))


def tiered_revenue_by_region(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return tiers.tiered_revenue_by_region(_hot(spark, folder), _cold(spark, folder), as_of)


def revenue_trend(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return tiers.revenue_trend(_hot(spark, folder), _cold(spark, folder), as_of)


# Semantic metrics over both tiers.


def metric_query(spark: SparkSession, folder: str) -> DataFrame:
    """Dairy revenue, units, count and average basket by region and store type."""
    return metrics.metric_query(
        _cube(spark, folder),
        ["revenue", "units_sold", "transaction_count", "avg_basket_size"],
        ["region", "store_type"],
        where=F.col("category") == F.lit("dairy"),
    )


def metric_revenue(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return metrics.metric_revenue(_cube(spark, folder), as_of)


def metric_transactions(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return metrics.metric_transactions(_cube(spark, folder), as_of)


def metric_avg_basket(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return metrics.metric_avg_basket(_cube(spark, folder), as_of)


def metric_units(spark: SparkSession, folder: str, as_of: str = D.AS_OF) -> DataFrame:
    return metrics.metric_units(_cube(spark, folder), as_of)


def metric_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.metric_revenue_by_category(_cube(spark, folder))


def metric_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.metric_revenue_by_region(_cube(spark, folder))


def metric_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and transaction count per category."""
    return metrics.metric_by_time(
        _cube(spark, folder), ["revenue", "transaction_count"], "day", ["category"]
    )


def metric_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per transaction by region."""
    return metrics.metric_ratio(_cube(spark, folder))


# Till lines.


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    priced = pricing.price_lines(read_table(spark, folder, "sale_requests"))
    return priced.select("line_id", "quantity", "unit_price", "total_amount")


def enrich_products(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "sale_requests").select("line_id", "product_id")
    enriched = pricing.enrich_products(lines, read_table(spark, folder, "product_catalog"))
    return enriched.select(
        "line_id", "product_id", "product_name", "category", "min_price", "max_price"
    )


# Audits and further semantic views.


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Hot transaction ids stored more than once (producer retries)."""
    return audits.duplicate_transactions(_hot(spark, folder))


def tier_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per hot event date, the share of transaction ids also held by the cold tier."""
    return audits.tier_overlap(_hot(spark, folder), _cold(spark, folder))


def metric_revenue_by_store_type(spark: SparkSession, folder: str) -> DataFrame:
    """All-time revenue per store type over both tiers, largest first."""
    return metrics.metric_revenue_by(_cube(spark, folder), "store_type")


def unique_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction of both tiers once, for totals without double counting."""
    return audits.unique_transactions(_hot(spark, folder), _cold(spark, folder))


def audit_till_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Wrong totals, unknown products and prices off the catalog's band, per till."""
    return audits.audit_till_prices(_hot(spark, folder), read_table(spark, folder, "product_catalog"))


def forecast_demand(spark: SparkSession, folder: str, as_of: str = D.FORECAST_FROM) -> DataFrame:
    """Expected daily units of every product for the four weeks from ``as_of`` on."""
    return forecast.forecast_demand(read_table(spark, folder, "product_partials"), date.fromisoformat(as_of))


def consumer_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which consumer groups committed messages late or not at all."""
    return kpis.consumer_delay(
        read_table(spark, folder, "pos_messages"), read_table(spark, folder, "consumer_commits")
    )
