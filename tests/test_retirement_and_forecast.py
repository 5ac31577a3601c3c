"""Retiring hot rows without losing sales, and demand forecasts. All rows are made up unless read from the tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillpoint.operators.forecast import forecast_demand
from tillpoint.sources.tables import read_table

AS_OF = datetime(2026, 12, 31, 23, 59, 59)
END = AS_OF - timedelta(days=90)


def _ids(rows):
    return sorted(r[0] for r in rows.select("transaction_id").collect() if r[0])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecast_is_better_than_last_months_sales(spark, tables):
    sales, start = read_table(spark, f"{data_root()}/{tables}", "product_partials"), date(2026, 12, 4)
    forecast = forecast_demand(sales, start)
    units = sales.groupBy("product_id", "date").agg(F.sum("units_sold").alias("units"))
    earlier = units.select("product_id", F.date_add("date", 28).alias("date"), F.col("units").alias("earlier"))
    both = forecast.join(units, ["product_id", "date"], "left").join(earlier, ["product_id", "date"], "left").na.fill(0)
    error = lambda c: F.avg((F.col(c) - F.col("units")) ** 2)
    own, naive, n, least = both.agg(error("forecast_units"), error("earlier"), F.count("*"), F.min("forecast_units")).first()
    assert own < 0.6 * naive and least >= 0
    assert n == 28 * sales.where(F.col("date") < F.lit(start)).select("product_id").distinct().count()
    past = forecast_demand(sales.where(F.col("date") < F.lit(start)), start)
    assert past.exceptAll(forecast).count() == 0


def test_forecast_of_new_old_and_returned_products(spark):
    start = date(2026, 12, 4)
    rows = [("new", start - timedelta(days=d), 10) for d in range(1, 15)]
    rows += [("gone", start - timedelta(days=200), 50), ("returned", start - timedelta(days=3), -4), ("later", start, 9)]
    got = forecast_demand(spark.createDataFrame(rows, "product_id string, date date, units_sold long"), start, days=14).collect()
    mean = lambda name: sum(r["forecast_units"] for r in got if r["product_id"] == name) / 14
    assert len(got) == 42 and mean("new") == pytest.approx(10, rel=0.05) and mean("gone") == mean("returned") == 0
    assert forecast_demand(spark.createDataFrame([], "product_id string, date date, units_sold long"), start).count() == 0
