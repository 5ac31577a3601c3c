"""Every batch report equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tests.compare import duck, first_difference, rows_of_duck, rows_of_spark, same_bag
from tillpoint.plans import batch, reference_sql

SQL = reference_sql.all_sql()
ORDERED = {
    "revenue_by_region",
    "revenue_by_region_rollup",
    "sales_by_category",
    "sales_by_category_rollup",
    "revenue_per_minute_by_region",
    "revenue_by_category_today",
    "transactions_per_minute",
    "top_products_by_revenue",
    "latest_transactions",
    "top_products",
    "revenue_share",
    "ingest_lag",
    "lag_breaches",
    "federated_revenue",
    "federated_total_revenue",
    "tiered_revenue_by_region",
    "revenue_trend",
    "metric_revenue_by_category",
    "metric_revenue_by_region",
    "metric_revenue_by_store_type",
    "duplicate_transactions",
    "tier_overlap",
}


FOLDERS = ("sf0.01", "odd")
_CONNECTIONS: dict = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck(folder)
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("tables", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_reference_sql(spark, name, tables):
    folder = f"{data_root()}/{tables}"
    df = getattr(batch, name)(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_duck(_con(folder), SQL[name])
    assert same_bag(got, want), first_difference(got, want)
    if name in ORDERED:
        assert got == want, "rows are equal but not in the same order"
