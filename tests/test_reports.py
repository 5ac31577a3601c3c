"""Reports on hand-built rows with expected values written out.

All transactions and rollup rows below are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from tests.test_operators import AS_OF, cold_df, cold_row, hot_df, hot_row
from tillpoint.operators import filters, kpis, metrics, rollups, tiers
from tillpoint.schema import CONSUMER_COMMITS, HOURLY_PARTIALS, MESSAGES, PRODUCT_PARTIALS
from tillpoint.sources import history

NOON = datetime(2026, 12, 31, 12)
START, END = NOON, NOON + timedelta(minutes=2)
MS = timedelta(milliseconds=1)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def around_noon(spark):
    """Rows just outside, at and inside both ends of a two-minute range."""
    return hot_df(spark, [
        hot_row("before", START - MS, "1"),
        hot_row("start", START, "2"),
        hot_row("same minute", START + timedelta(seconds=59), "4", region="DN"),
        hot_row("same region", START + timedelta(seconds=59), "8"),
        hot_row("end", END, "16"),
        hot_row("after", END + MS, "32"),
    ])


def test_time_range_includes_both_ends(around_noon):
    kept = filters.filter_time_range(around_noon, START, END)
    assert {r["transaction_id"] for r in kept.collect()} == {"start", "same minute", "same region", "end"}


def test_revenue_per_minute_by_region(around_noon):
    assert rows_of(kpis.revenue_per_minute_by_region(around_noon, START, END)) == [
        (START, "DN", D("4.00")), (START, "HN", D("10.00")), (END, "HN", D("16.00")),
    ]


def test_transaction_rates(around_noon):
    assert rows_of(kpis.transactions_per_minute(around_noon, START, END)) == [(START, 3), (END, 1)]
    assert rows_of(kpis.transactions_per_second(around_noon, START, END)) == [(4 / 120,)]


def test_revenue_by_category_covers_the_whole_day(spark):
    day = datetime(2026, 12, 31)
    tx = hot_df(spark, [
        hot_row("yesterday", day - MS, "100"),
        hot_row("first", day, "1"),
        hot_row("last", day + timedelta(days=1) - MS, "2"),
        hot_row("juice", NOON, "5", category="juice"),
        hot_row("tie", NOON, "3", category="yogurt"),
        hot_row("tomorrow", day + timedelta(days=1), "100"),
    ])
    # The report's time is noon: later rows of the day count too.
    assert rows_of(kpis.revenue_by_category_today(tx, NOON)) == [
        ("juice", D("5.00")), ("dairy", D("3.00")), ("yogurt", D("3.00")),
    ]


def test_both_tiers_meet_at_the_cut_off(spark):
    now, cut = datetime(2026, 12, 31, 12), datetime(2026, 12, 30, 12)
    oldest = now - timedelta(days=3)
    hot = hot_df(spark, [hot_row("a", cut - MS, "100"), hot_row("b", cut, "1"), hot_row("c", now, "2", region="DN")])
    cold = cold_df(spark, [
        cold_row("d", oldest - MS, 100.0), cold_row("e", oldest, 4.0), cold_row("f", cut - MS, 8.0),
        cold_row("g", cut, 100.0), cold_row("h", oldest, 0.5, region=None),
    ])
    assert rows_of(tiers.tiered_revenue_by_region(hot, cold, now, days=3)) == [
        ("HN", D("13.00"), 3), ("DN", D("2.00"), 1), (None, D("0.50"), 1),
    ]
    assert rows_of(tiers.revenue_trend(hot, cold, now, days=3)) == [
        (date(2026, 12, 28), D("4.50")), (date(2026, 12, 30), D("9.00")), (date(2026, 12, 31), D("2.00")),
    ]


def test_metrics_over_both_tiers(spark):
    hot = hot_df(spark, [hot_row("a", NOON, "1", qty=3), hot_row("b", NOON, "2", region="DN", category="juice")])
    cold = cold_df(spark, [cold_row("a", NOON, 1.0), cold_row("c", datetime(2026, 8, 1), None, region=None)])
    tx = tiers.union_tiers(hot, cold)
    value = lambda metric: metric(tx, AS_OF).first()["value"]
    assert value(metrics.metric_revenue) == D("4.00")
    # A row counts without an amount, but not towards the mean amount.
    assert value(metrics.metric_transactions) == 4
    assert value(metrics.metric_avg_basket) == pytest.approx(4 / 3)
    assert value(metrics.metric_units) == 6
    assert rows_of(metrics.metric_revenue_by_category(tx)) == [("dairy", D("2.00")), ("juice", D("2.00"))]
    assert rows_of(metrics.metric_revenue_by_region(tx)) == [("DN", D("2.00")), ("HN", D("2.00")), (None, None)]


def test_top_products_merge_names_and_keep_to_their_days(spark):
    row = lambda day, pid, name, revenue, units: (day, pid, name, "dairy", D(revenue), units, 1)
    last = date(2026, 12, 31)
    partials = spark.createDataFrame([
        row(last, "SKU_1", "Milk", "1", 5), row(last, "SKU_1", "Fresh Milk", "2", 6),
        row(last - timedelta(days=29), "SKU_2", "Milk", "50", 10),
        row(last - timedelta(days=30), "SKU_2", "Milk", "1", 100), row(last + timedelta(days=1), "SKU_3", "Tea", "1", 100),
    ], PRODUCT_PARTIALS)
    assert rows_of(kpis.top_products(partials, AS_OF)) == [("SKU_1", 11, D("3.00")), ("SKU_2", 10, D("50.00"))]
    assert rows_of(kpis.top_products(partials, AS_OF, by="revenue", k=1)) == [("SKU_2", 10, D("50.00"))]


def test_reconciliation_shows_keys_of_either_side(spark):
    hot = hot_df(spark, [hot_row("a", NOON, "1"), hot_row("b", NOON + timedelta(minutes=59), "2"), hot_row("c", NOON, "4", region="DN")])
    partials = spark.createDataFrame([
        (NOON, "HN", "dairy", D(1), 1, 1), (NOON, "HN", "dairy", D(3), 1, 1), (NOON, "HP", "dairy", D(8), 1, 1),
    ], HOURLY_PARTIALS)
    found = {r["region"]: tuple(r)[3:] for r in rollups.reconcile_rollups(hot, partials).collect()}
    assert found == {
        "HN": (D("3.00"), D("4.00"), 2, 2, D("1.00"), 0),
        "DN": (D("4.00"), D("0.00"), 1, 0, D("-4.00"), -1),
        "HP": (D("0.00"), D("8.00"), 0, 1, D("8.00"), 1),
    }


def test_time_travel_includes_the_load_of_that_second(spark):
    load = datetime(2026, 12, 1)
    cold = cold_df(spark, [cold_row(str(i), NOON, 1.0, committed=load + i * timedelta(seconds=1)) for i in range(3)])
    kept = history.read_as_of(cold, load + timedelta(seconds=1))
    assert {r["transaction_id"] for r in kept.collect()} == {"0", "1"}


def test_delays_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(kpis, "_OFFSET_BLOCK", 7)
    rng, day = random.Random(1), datetime(2026, 12, 31)
    at = lambda minutes: day + timedelta(minutes=minutes, microseconds=rng.randrange(10**6))
    messages = [(p, o, at(o * 4 + rng.randrange(-3, 4)), "") for p in range(3) for o in range(50)]
    # Made-up commits: repeated, falling and far-reaching offsets, and one group without the third partition.
    commits = [(g, p, rng.randrange(60), at(rng.randrange(250))) for g, top in (("a", 3), ("b", 2), ("", 3)) for p in range(top) for _ in range(12)]
    want = {}
    for group in {c[0] for c in commits}:
        for p, o, published, _ in messages:
            waits = [(t - published).total_seconds() for g, q, end, t in commits if (g, q) == (group, p) and end > o]
            want.setdefault((group, published.replace(minute=0, second=0, microsecond=0)), []).append(min(waits, default=None))
    got = kpis.consumer_delay(
        spark.createDataFrame(messages, MESSAGES), spark.createDataFrame([*commits, *commits[:9]], CONSUMER_COMMITS)
    ).collect()
    assert len(got) == len(want)
    for r in got:
        waits = want[r["group_id"], r["hour"]]
        known = [w for w in waits if w is not None]
        assert (r["messages"], r["pending"], r["late"]) == (len(waits), len(waits) - len(known), sum(w > 60 for w in known))
        assert r["max_delay"] == (pytest.approx(max(known)) if known else None)
        assert r["avg_delay"] == (pytest.approx(sum(known) / len(known)) if known else None)
