"""Benchmark aggregates, live dashboard panels, freshness and top-k reports.

Each function takes a DataFrame in the canonical schema and returns the small
aggregated answer. Raw and rollup variants of the same question exist side by
side (count, revenue by region, sales by category); the caller picks the table,
and the rollup answer reads orders of magnitude fewer rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.money import mean_rounded_half_even, sum_money
from tillpoint.functions.timefns import day_bounds, epoch_millis, instant
from tillpoint.operators.filters import filter_day, filter_since_day_start, filter_time_range


def _zero_money():
    return F.lit(0).cast("decimal(38,2)")


def _zero_long():
    return F.lit(0).cast("bigint")


# Benchmark pairs: raw table and hourly rollup.


def count_transactions(tx: DataFrame) -> DataFrame:
    """Number of raw rows, duplicates and default rows included."""
    return tx.agg(F.count(F.lit(1)).alias("tx_count"))


def count_from_rollup(hourly: DataFrame) -> DataFrame:
    """The same count from the rollup's partial counts; 0 for an empty table."""
    return hourly.agg(F.coalesce(F.sum("tx_count"), _zero_long()).cast("bigint").alias("tx_count"))


def revenue_by_region(tx: DataFrame) -> DataFrame:
    """Revenue per region text, largest first."""
    return (
        tx.groupBy("region")
        .agg(sum_money("total_amount").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("region"))
    )


def revenue_by_region_rollup(hourly: DataFrame) -> DataFrame:
    """Revenue per region from the hourly rollup, largest first."""
    return (
        hourly.groupBy("region")
        .agg(sum_money("revenue").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("region"))
    )


def sales_by_category(tx: DataFrame) -> DataFrame:
    """Revenue and units per category text, by revenue descending."""
    return (
        tx.groupBy("category")
        .agg(
            sum_money("total_amount").alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units_sold"),
        )
        .orderBy(F.desc("revenue"), F.asc("category"))
    )


def sales_by_category_rollup(hourly: DataFrame) -> DataFrame:
    """Revenue and units per category from the hourly rollup."""
    return (
        hourly.groupBy("category")
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("units_sold").cast("bigint").alias("units_sold"),
        )
        .orderBy(F.desc("revenue"), F.asc("category"))
    )


# Live dashboard panels. "Today" is as_of's whole UTC calendar day.


def revenue_today(hourly: DataFrame, as_of: str | datetime) -> DataFrame:
    """Rollup revenue from midnight on, later hours included; 0 when none."""
    rows = filter_since_day_start(hourly, as_of)
    return rows.agg(F.coalesce(sum_money("revenue"), _zero_money()).alias("value"))


def transactions_today(tx: DataFrame, as_of: str | datetime) -> DataFrame:
    """Rows on as_of's day; 0 when none."""
    return filter_day(tx, as_of).agg(F.count(F.lit(1)).alias("value"))


def avg_basket_today(tx: DataFrame, as_of: str | datetime) -> DataFrame:
    """Exact mean line amount today, rounded half to even; null when no rows."""
    day = filter_day(tx, as_of).agg(
        F.sum("total_amount").alias("_total"), F.count("total_amount").alias("_n")
    )
    return day.select(mean_rounded_half_even("_total", "_n").alias("value"))


def units_today(tx: DataFrame, as_of: str | datetime) -> DataFrame:
    """Units sold today; 0 when none."""
    return filter_day(tx, as_of).agg(
        F.coalesce(F.sum("quantity"), _zero_long()).cast("bigint").alias("value")
    )


def revenue_per_minute_by_region(
    tx: DataFrame, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Minute revenue per region inside [start, end]; empty minutes absent."""
    rows = filter_time_range(tx, start, end)
    return (
        rows.groupBy(F.date_trunc("minute", "timestamp").alias("time"), "region")
        .agg(sum_money("total_amount").alias("value"))
        .orderBy("time", "region")
    )


def revenue_by_category_today(tx: DataFrame, as_of: str | datetime) -> DataFrame:
    """Today's revenue per category, largest first."""
    return (
        filter_day(tx, as_of)
        .groupBy("category")
        .agg(sum_money("total_amount").alias("value"))
        .orderBy(F.desc("value"), F.asc("category"))
    )


def transactions_per_minute(tx: DataFrame, start: str | datetime, end: str | datetime) -> DataFrame:
    """Row count per minute inside [start, end], oldest first."""
    rows = filter_time_range(tx, start, end)
    return (
        rows.groupBy(F.date_trunc("minute", "timestamp").alias("time"))
        .agg(F.count(F.lit(1)).alias("value"))
        .orderBy("time")
    )


def transactions_per_second(
    tx: DataFrame, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Rows inside [start, end] divided by the range length in seconds."""
    seconds = (instant(end) - instant(start)).total_seconds()
    if seconds <= 0:
        raise ValueError("the time range must have a positive length")
    rows = filter_time_range(tx, start, end)
    return rows.agg((F.count(F.lit(1)) / F.lit(seconds)).cast("double").alias("tps"))


def top_products_by_revenue(tx: DataFrame, as_of: str | datetime, k: int = 10) -> DataFrame:
    """Today's top ``k`` product names by revenue; ties to the lower name."""
    return (
        filter_day(tx, as_of)
        .groupBy("product_name")
        .agg(sum_money("total_amount").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("product_name"))
        .limit(k)
    )


def latest_transactions(hot: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest rows, all columns, ties by id then arrival."""
    return hot.orderBy(F.desc("timestamp"), F.asc("transaction_id"), F.asc("insert_time")).limit(k)


def top_products(
    product_rollup: DataFrame,
    as_of: str | datetime,
    by: str = "units_sold",
    days: int = 30,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` product ids over the ``days`` UTC days ending on as_of's date."""
    if by not in ("units_sold", "revenue"):
        raise ValueError("rank by 'units_sold' or 'revenue'")
    start, _ = day_bounds(as_of)
    first = (start - timedelta(days=days - 1)).date()
    last = start.date()
    rows = product_rollup.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
    return (
        rows.groupBy("product_id")
        .agg(
            F.sum("units_sold").cast("bigint").alias("units_sold"),
            sum_money("revenue").alias("revenue"),
        )
        .orderBy(F.desc(by), F.asc("product_id"))
        .limit(k)
    )


def revenue_share(tx: DataFrame, dimension: str = "category") -> DataFrame:
    """Each group's revenue and its percent of the total, largest first.

    The total is a scalar subquery over the already-aggregated groups, so no
    raw row is moved to a single task.
    """
    groups = tx.groupBy(dimension).agg(sum_money("total_amount").alias("value"))
    total = groups.select(F.sum("value").cast("double")).scalar()
    percent = F.try_divide(F.col("value").cast("double") * F.lit(100.0), total)
    return groups.select(dimension, "value", percent.alias("percent")).orderBy(
        F.desc("value"), F.asc(dimension)
    )


# Freshness and consumer health.


def with_lag(hot: DataFrame) -> DataFrame:
    """Rows with ``lag_ms`` = arrival minus event time, in milliseconds."""
    return hot.withColumn("lag_ms", epoch_millis("insert_time") - epoch_millis("timestamp"))


def ingest_lag(hot: DataFrame) -> DataFrame:
    """Mean and worst arrival lag per arrival minute, oldest first."""
    return (
        with_lag(hot)
        .groupBy(F.date_trunc("minute", "insert_time").alias("time"))
        .agg(
            F.avg("lag_ms").cast("double").alias("avg_lag_ms"),
            F.max("lag_ms").cast("bigint").alias("max_lag_ms"),
        )
        .orderBy("time")
    )


def lag_breaches(hot: DataFrame, threshold_s: float = 30) -> DataFrame:
    """Arrival minutes with rows lagging more than ``threshold_s`` seconds."""
    limit_ms = F.lit(int(round(threshold_s * 1000)))
    return (
        with_lag(hot)
        .groupBy(F.date_trunc("minute", "insert_time").alias("time"))
        .agg(
            F.count_if(F.col("lag_ms") > limit_ms).alias("breaches"),
            F.count(F.lit(1)).alias("tx_count"),
        )
        .where(F.col("breaches") > 0)
        .orderBy("time")
    )


def consumer_backlog(messages: DataFrame, commits: DataFrame, limit: int = 10000) -> DataFrame:
    """Unconsumed messages per consumer group and topic partition.

    produced = greatest offset + 1 per partition; committed = greatest committed
    offset of the group on that partition (0 if none). Both sides are reduced to
    one row per partition (and group) before they meet. Every group is paired
    with every partition: the topic's partitions, which its configuration bounds,
    travel as one list to each distinct group.
    """
    produced = messages.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("produced"))
    partitions = produced.select(F.collect_list(F.struct("msg_partition", "produced"))).scalar()
    grid = commits.select("group_id").distinct().select("group_id", F.inline(partitions))
    committed = commits.groupBy("group_id", "msg_partition").agg(
        F.max("committed_offset").alias("committed")
    )
    backlog = (F.col("produced") - F.coalesce("committed", _zero_long())).cast("bigint")
    return (
        grid.join(committed, ["group_id", "msg_partition"], "left")
        .select("group_id", "msg_partition", backlog.alias("backlog"))
        .withColumn("breach", F.col("backlog") > F.lit(limit))
    )


#: Offsets of a topic partition that are matched with commits together.
_OFFSET_BLOCK = 1 << 16


def _commit_stretches(commits: DataFrame) -> DataFrame:
    """Stretches of offsets that every group has consumed at one time of its own.

    One row per topic partition and committed offset, whichever group committed it:
    ``last``, the stretch's last offset, and ``times``, for each group that has
    consumed the stretch its name and the earliest commit at or beyond it, in
    microseconds, earliest first.
    """
    offsets = commits.groupBy("group_id", "msg_partition", "committed_offset").agg(F.min(F.unix_micros("committed_at")).alias("at"))
    ends, groups = (offsets.select(c, "msg_partition").distinct() for c in ("committed_offset", "group_id"))
    every = ends.join(groups, "msg_partition").join(offsets, ["group_id", "msg_partition", "committed_offset"], "left")
    beyond = Window.partitionBy("group_id", "msg_partition").orderBy(F.desc("committed_offset"))
    consumed = every.withColumn("at", F.min("at").over(beyond.rowsBetween(Window.unboundedPreceding, 0))).where("at is not null")
    return consumed.groupBy("msg_partition", (F.col("committed_offset") - 1).alias("last")).agg(
        F.sort_array(F.collect_list(F.struct("at", "group_id"))).alias("times")
    )


def consumer_delay(messages: DataFrame, commits: DataFrame, limit_s: float = 60) -> DataFrame:
    """Per consumer group and publication hour: how long messages waited for their commit.

    A commit consumes all earlier offsets of its partition, so the commits of all
    groups cut a partition into stretches that each group consumed at one time. A
    message finds its one stretch by sorting offsets and stretch ends together,
    in blocks of offsets, and is then only counted: the groups come in once
    messages are summed per stretch and hour. Every group has a row for every hour
    with messages; those it has not consumed are ``pending``.
    """
    block = lambda offset: F.floor(offset / F.lit(_OFFSET_BLOCK))
    last, part = F.col("last"), ["msg_partition", "block"]
    stretches = _commit_stretches(commits)
    start = F.coalesce(F.lag("last").over(Window.partitionBy("msg_partition").orderBy("last")) + 1, F.lit(0))
    ends = stretches.withColumn("start", start).where((last >= 0) & (F.col("start") <= last))
    ends = ends.select("msg_partition", F.explode(F.sequence(block(F.col("start")), block(last))).alias("block"), last.alias("offset"), F.struct("last", "times").alias("stretch"))
    placed = messages.select("msg_partition", block(F.col("msg_offset")).alias("block"), F.col("msg_offset").alias("offset"), "published_at")
    following = Window.partitionBy(*part).orderBy(F.desc("offset"), F.col("published_at").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    merged = placed.unionByName(ends, allowMissingColumns=True).withColumn("stretch", F.last("stretch", ignorenulls=True).over(following))
    found = merged.where(F.col("published_at").isNotNull() & F.col("stretch").isNotNull())

    hour = F.date_trunc("hour", "published_at")
    limit, published = F.lit(int(limit_s * 1_000_000)), F.unix_micros("published_at")
    # Times are sorted, so the number of groups that were late tells which ones.
    late = F.size(F.filter("stretch.times", lambda t: t["at"] - published > limit))
    since = published - F.unix_micros(hour)
    counted = found.groupBy("msg_partition", "stretch.last", hour.alias("hour"), late.alias("late")).agg(
        F.any_value("stretch.times").alias("times"), F.count(F.lit(1)).alias("n"), F.sum(since).alias("since"), F.min(since).alias("first")
    )
    each = counted.select("hour", "late", "n", "since", "first", F.size("times").alias("groups"), F.posexplode("times").alias("place", "time"))
    waited = F.col("time.at") - F.unix_micros("hour")
    consumed = each.groupBy("time.group_id", "hour").agg(
        F.sum("n").alias("consumed"),
        F.sum(F.when(F.col("place") >= F.col("groups") - F.col("late"), F.col("n")).otherwise(0)).alias("late"),
        (F.sum((F.col("n") * waited - F.col("since")).cast("decimal(38,0)")).cast("double") / F.sum("n") / 1e6).alias("avg_delay"),
        (F.max(waited - F.col("first")) / 1e6).alias("max_delay"),
    )
    hours = messages.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
    # The result has a row for each group and hour, and so has this product of two small tables.
    grid = commits.select("group_id").distinct().crossJoin(hours)
    return grid.join(consumed, ["group_id", "hour"], "left").select(
        "group_id",
        "hour",
        "messages",
        (F.col("messages") - F.coalesce("consumed", _zero_long())).alias("pending"),
        F.coalesce("late", _zero_long()).alias("late"),
        "avg_delay",
        "max_delay",
    )


def revenue_growth_by_region(hourly: DataFrame) -> DataFrame:
    """Monthly revenue per region and its growth over the calendar month before.

    ``growth`` is a fraction (0.25 is a quarter more); null without revenue in
    the month before.
    """
    month = F.to_date(F.date_trunc("month", "hour")).alias("month")
    monthly = hourly.groupBy("region", month).agg(sum_money("revenue").alias("revenue"))
    before = Window.partitionBy("region").orderBy("month")
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    monthly = monthly.withColumn("previous_revenue", F.when(adjacent, F.lag("revenue").over(before)))
    ratio = F.try_divide(F.col("revenue").cast("double"), F.col("previous_revenue").cast("double"))
    return monthly.withColumn("growth", ratio - 1)
