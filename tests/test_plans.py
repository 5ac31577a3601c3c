"""Plan shape: no Python in any plan, time filters reach the scan, checked broadcast."""

from __future__ import annotations

import inspect
import json

import pytest

from tillpoint.plans import batch, dashboards
from tillpoint.sources import store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    name
    for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_runs_inside_a_plan(spark, sf0001, name):
    plan = _plan(getattr(batch, name)(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize(
    "name",
    [
        "filter_day",
        "filter_time_range",
        "transactions_today",
        "revenue_per_minute_by_region",
        "top_products_by_revenue",
        "union_tiers_bounded",
        "tiered_revenue_by_region",
        "revenue_trend",
    ],
)
def test_time_ranges_are_pushed_into_the_scan(spark, sf0001, name):
    plan = _plan(getattr(batch, name)(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_rollup_day_filter_is_pushed(spark, sf0001):
    assert "GreaterThanOrEqual(date" in _plan(batch.top_products(spark, sf0001))
    assert "GreaterThanOrEqual(hour" in _plan(batch.revenue_today(spark, sf0001))


def test_catalog_join_is_a_checked_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in _plan(batch.enrich_products(spark, sf0001))


def test_columns_are_pruned(spark, sf0001):
    plan = _plan(batch.revenue_by_region(spark, sf0001))
    assert "ReadSchema: struct<total_amount:decimal(15,2),region:string>" in plan


def test_tiers_are_aggregated_before_the_federated_join(spark, sf0001):
    plan = _plan(batch.federated_revenue(spark, sf0001))
    join = plan.index("SortMergeJoin") if "SortMergeJoin" in plan else plan.index("HashJoin")
    assert "HashAggregate" in plan[join:]


def test_dashboard_panels_equal_their_reports(spark, sf0001, scratch_dir):
    """A refresh over kept totals gives the same panels as the reports over raw rows."""
    for day in ("2026-12-20", "2026-12-31"):
        as_of, totals = f"{day} 23:59:59", f"{scratch_dir}/totals"
        rows = dashboards.refresh_dashboards(spark, sf0001, as_of, f"{scratch_dir}/{day}", totals).collect()
        for name in ("metric_revenue", "metric_transactions", "metric_units", "revenue_today", "units_today"):
            want = getattr(batch, name)(spark, sf0001, as_of).first()["value"]
            got = [json.loads(r["row"])["value"] for r in rows if r["panel"] == name]
            assert [float(x) for x in got] == [float(want)], name
        for name in ("metric_revenue_by_category", "metric_revenue_by_region"):
            want = {(r["metric"], float(r["value"] or 0)) for r in getattr(batch, name)(spark, sf0001).collect()}
            got = [json.loads(r["row"]) for r in rows if r["panel"] == name]
            assert {(x.get("metric"), float(x.get("value") or 0)) for x in got} == want
    assert len(store.list_dirs(spark, totals)) == 2
