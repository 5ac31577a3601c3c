"""Demand forecasts from the product rollup."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days of history that a forecast learns from: whole weeks, so each weekday counts alike.
LEARNED_DAYS = 84


def forecast_demand(product_days: DataFrame, as_of: date, days: int = 28) -> DataFrame:
    """Expected units of each product for each of the ``days`` from ``as_of`` on.

    A product's level is its mean over the last twelve weeks, or since its first
    sale if that is later; days without sales count as 0. It is scaled by how all
    products together sell on that weekday. Every product that was ever sold before
    ``as_of`` has a forecast. The partial rows are summed first, so everything after
    works on one row per product or weekday.
    """
    since = as_of - timedelta(days=LEARNED_DAYS)
    sold = product_days.where(F.col("date") < F.lit(as_of)).groupBy("product_id", "date").agg(F.sum("units_sold").alias("units"))
    recent = F.when(F.col("date") >= F.lit(since), F.col("units"))
    first = F.greatest(F.min("date"), F.lit(since))
    levels = sold.groupBy("product_id").agg((F.coalesce(F.sum(recent), F.lit(0)) / F.date_diff(F.lit(as_of), first)).alias("level"))

    weekday = F.dayofweek("date").alias("weekday")
    by_weekday = sold.groupBy(weekday).agg(F.sum(recent).alias("units"))
    usual = by_weekday.agg(F.sum("units") / 7).scalar()
    factors = by_weekday.select("weekday", F.try_divide("units", usual).alias("factor"))

    ahead = F.sequence(F.lit(as_of), F.lit(as_of + timedelta(days=days - 1)))
    grid = levels.select("product_id", "level", F.explode(ahead).alias("date")).withColumn("weekday", F.dayofweek("date"))
    # A weekday on which nothing was ever sold has no row; one without any recent sales has no factor.
    expected = F.col("level") * F.coalesce("factor", F.lit(1.0))
    return grid.join(factors, "weekday", "left").select("product_id", "date", F.greatest(expected, F.lit(0.0)).alias("forecast_units"))
