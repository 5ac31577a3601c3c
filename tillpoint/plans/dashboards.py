"""Refresh every dashboard panel at one ``as_of`` and keep each as JSON lines.

Instead of each panel querying the tables on every refresh, one job computes
all fourteen panels and writes them as small JSON-lines files a dashboard can
serve directly. The job reads each large input once:

* today's hot rows are filtered once (a pushed-down time range) and written as
  a small table that the seven raw-row live panels read;
* the semantic panels read a (region, category) pre-aggregate of both tiers,
  holding sums and counts only, from which every measure is derived exactly.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.money import sum_money
from tillpoint.functions.timefns import day_bounds, instant
from tillpoint.operators import filters, kpis, tiers
from tillpoint.plans import defaults as D
from tillpoint.session import work_dir
from tillpoint.sources import export, preaggregate
from tillpoint.sources.tables import read_table

LIVE_PANELS = (
    "revenue_today",
    "transactions_today",
    "avg_basket_today",
    "units_today",
    "revenue_per_minute_by_region",
    "revenue_by_category_today",
    "transactions_per_minute",
    "top_products_by_revenue",
)
SEMANTIC_PANELS = (
    "metric_revenue",
    "metric_transactions",
    "metric_avg_basket",
    "metric_units",
    "metric_revenue_by_category",
    "metric_revenue_by_region",
)


# Columns that the live panels read of today's rows.
LIVE_COLUMNS = ("timestamp", "region", "category", "product_name", "quantity", "total_amount")
# Shape of the sums behind the semantic panels.
TOTALS = {"dimensions": ("region", "category"), "grain": "year"}


def live_panels(today: DataFrame, hourly: DataFrame, as_of) -> dict[str, DataFrame]:
    """The eight live panels from today's hot rows and the hourly rollup."""
    start, end = day_bounds(as_of)
    last_second = end - timedelta(seconds=1)
    return {
        "revenue_today": kpis.revenue_today(hourly, as_of),
        "transactions_today": kpis.transactions_today(today, as_of),
        "avg_basket_today": kpis.avg_basket_today(today, as_of),
        "units_today": kpis.units_today(today, as_of),
        "revenue_per_minute_by_region": kpis.revenue_per_minute_by_region(today, start, last_second),
        "revenue_by_category_today": kpis.revenue_by_category_today(today, as_of),
        "transactions_per_minute": kpis.transactions_per_minute(today, start, last_second),
        "top_products_by_revenue": kpis.top_products_by_revenue(today, as_of),
    }


def semantic_panels(pre: DataFrame, as_of) -> dict[str, DataFrame]:
    """The six semantic panels from a (region, category) pre-aggregate."""
    time = F.lit(instant(as_of)).alias("time")
    totals = pre.agg(
        sum_money("revenue").alias("revenue"),
        F.sum("transaction_count").cast("bigint").alias("transactions"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("amount_count").cast("bigint").alias("amounts"),
    )

    def by(dim: str) -> DataFrame:
        return (
            pre.groupBy(dim)
            .agg(sum_money("revenue").alias("value"))
            .select(F.col(dim).alias("metric"), "value")
            .orderBy(F.desc("value"), F.asc_nulls_last("metric"))
        )

    avg = F.try_divide(F.col("revenue").cast("double"), F.col("amounts").cast("double"))
    return {
        "metric_revenue": totals.select(time, F.col("revenue").alias("value")),
        "metric_transactions": totals.select(time, F.col("transactions").alias("value")),
        "metric_avg_basket": totals.select(time, avg.alias("value")),
        "metric_units": totals.select(time, F.col("units").alias("value")),
        "metric_revenue_by_category": by("category"),
        "metric_revenue_by_region": by("region"),
    }


def _run_all(jobs: dict) -> None:
    """Run independent Spark jobs concurrently from threads of the Spark driver."""
    with ThreadPoolExecutor(max_workers=min(8, len(jobs))) as pool:
        for future in [pool.submit(job) for job in jobs.values()]:
            future.result()


def refresh_dashboards(
    spark: SparkSession,
    folder: str,
    as_of: str = D.AS_OF,
    store_dir: str | None = None,
    totals_dir: str | None = None,
) -> DataFrame:
    """Write all fourteen panels as JSON lines; return (panel, row) read back.

    ``totals_dir`` keeps the sums behind the semantic panels from one refresh to
    the next, so a refresh reads raw rows of both tiers only from the day of the
    last refresh on. Without it they are built anew.
    """
    root = store_dir.rstrip("/") if store_dir else work_dir(spark, "refresh_dashboards")
    hot = read_table(spark, folder, "pos_hot")
    arrivals = tiers.arrivals(hot, read_table(spark, folder, "pos_history"))
    totals = totals_dir or f"{root}/_totals"
    today = filters.filter_day(hot, as_of).select(*LIVE_COLUMNS)

    def add_up() -> None:
        preaggregate.refresh(arrivals, totals, day_bounds(as_of)[0], **TOTALS)
        preaggregate.current(arrivals, totals, **TOTALS).write.parquet(f"{root}/_semantic")

    _run_all({"_today": lambda: today.write.parquet(f"{root}/_today"), "_semantic": add_up})
    today = spark.read.schema(today.schema).parquet(f"{root}/_today")
    pre = spark.read.parquet(f"{root}/_semantic")

    panels = {
        **live_panels(today, read_table(spark, folder, "hourly_partials"), as_of),
        **semantic_panels(pre, as_of),
    }
    # Panels are small aggregates (at most one row per minute and region), so
    # each is written as a single ordered file.
    _run_all(
        {
            name: (lambda df=df, name=name: export.export_json_lines(df.coalesce(1), f"{root}/{name}"))
            for name, df in panels.items()
        }
    )
    frames = [
        spark.read.text(f"{root}/{name}").select(F.lit(name).alias("panel"), F.col("value").alias("row"))
        for name in panels
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
