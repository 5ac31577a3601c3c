"""Operators on small hand-built rows: boundaries, empty input, ties, nulls.

All transactions, till lines and messages below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpoint.operators import kpis, metrics, pricing, rollups, tiers
from tillpoint.schema import HISTORY, HOT, HOURLY_PARTIALS

D = Decimal


def hot_row(tid, ts, amount, qty=1, region="HN", category="dairy", name="Milk", pid="SKU_1", ins=None):
    return (
        tid, "POS_1", pid, name, category, qty, D(amount), D(amount), region, "supermarket",
        ts, ins or ts,
    )


def hot_df(spark, rows):
    return spark.createDataFrame(rows, HOT)


def cold_df(spark, rows):
    return spark.createDataFrame(rows, HISTORY)


def cold_row(tid, ts, amount, region="HN", category="dairy", committed=datetime(2026, 12, 1)):
    return (tid, "POS_1", "SKU_1", "Milk", category, 1, amount, amount, region, "supermarket", ts, committed, None)


AS_OF = "2026-12-31 23:59:59"


def test_today_includes_whole_calendar_day(spark):
    rows = [
        hot_row("a", datetime(2026, 12, 31, 23, 59, 59, 999000), "2.00"),
        hot_row("b", datetime(2027, 1, 1, 0, 0, 0), "3.00"),
        hot_row("c", datetime(2026, 12, 30, 23, 59, 59, 999999), "5.00"),
        hot_row("d", datetime(2026, 12, 31, 0, 0, 0), "3.00"),
    ]
    df = hot_df(spark, rows)
    assert kpis.transactions_today(df, AS_OF).first()["value"] == 2
    assert kpis.units_today(df, AS_OF).first()["value"] == 2
    # Amounts 2 and 3: the exact mean 2.5 rounds to the even neighbour.
    assert kpis.avg_basket_today(df, AS_OF).first()["value"] == 2.0


def test_mean_rounding_is_exact_half_even(spark):
    cases = [(["3.00", "4.00"], 4.0), (["1.00", "2.00", "2.00"], 2.0), (["-2.00", "-3.00"], -2.0),
             (["0.01", "0.00"], 0.0), (["1.50"], 2.0), (["2.50"], 2.0), (["2.51"], 3.0)]
    for amounts, want in cases:
        rows = [hot_row(str(i), datetime(2026, 12, 31, 1), a) for i, a in enumerate(amounts)]
        got = kpis.avg_basket_today(hot_df(spark, rows), AS_OF).first()["value"]
        assert got == want, (amounts, got)


def test_empty_input_gives_zero_or_null(spark):
    empty = hot_df(spark, [])
    hourly = spark.createDataFrame([], HOURLY_PARTIALS)
    assert kpis.transactions_today(empty, AS_OF).first()["value"] == 0
    assert kpis.units_today(empty, AS_OF).first()["value"] == 0
    assert kpis.avg_basket_today(empty, AS_OF).first()["value"] is None
    assert kpis.revenue_today(hourly, AS_OF).first()["value"] == D("0.00")
    assert kpis.count_from_rollup(hourly).first()["tx_count"] == 0
    assert kpis.count_transactions(empty).first()["tx_count"] == 0
    assert metrics.metric_revenue(tiers.hot_columns(empty), AS_OF).first()["value"] is None


def test_revenue_today_counts_later_hours(spark):
    hourly = spark.createDataFrame(
        [
            (datetime(2026, 12, 31, 0), "HN", "dairy", D("1.00"), 1, 1),
            (datetime(2027, 1, 1, 5), "HN", "dairy", D("2.00"), 1, 1),
            (datetime(2026, 12, 30, 23), "HN", "dairy", D("4.00"), 1, 1),
        ],
        HOURLY_PARTIALS,
    )
    assert kpis.revenue_today(hourly, AS_OF).first()["value"] == D("3.00")


def test_top_k_ties_go_to_the_lower_name(spark):
    ts = datetime(2026, 12, 31, 12)
    rows = [hot_row(str(i), ts, "10.00", name=f"P{i:02d}") for i in range(12)]
    top = kpis.top_products_by_revenue(hot_df(spark, rows), AS_OF).collect()
    assert [r["product_name"] for r in top] == [f"P{i:02d}" for i in range(10)]


def test_latest_transactions_tie_break(spark):
    ts = datetime(2026, 12, 31, 12)
    rows = [hot_row(t, ts, "1.00", ins=datetime(2026, 12, 31, 12, 0, s)) for t, s in
            [("b", 1), ("a", 5), ("a", 2), ("c", 0), ("d", 0), ("e", 0)]]
    got = [(r["transaction_id"], r["insert_time"].second) for r in kpis.latest_transactions(hot_df(spark, rows)).collect()]
    assert got == [("a", 2), ("a", 5), ("b", 1), ("c", 0), ("d", 0)]


def test_revenue_share_adds_to_100(spark):
    rows = [hot_row(str(i), datetime(2026, 12, 1), a, category=c) for i, (a, c) in
            enumerate([("1.00", "dairy"), ("2.00", "juice"), ("3.00", "juice"), ("0.50", "")])]
    share = kpis.revenue_share(hot_df(spark, rows)).collect()
    assert share[0]["category"] == "juice"
    assert sum(r["percent"] for r in share) == pytest.approx(100.0)


def test_lag_per_arrival_minute(spark):
    t = datetime(2026, 12, 31, 10, 0, 0, 500000)
    rows = [
        hot_row("a", t, "1.00", ins=datetime(2026, 12, 31, 10, 0, 0)),  # clock truncation: -500 ms
        hot_row("b", datetime(2026, 12, 31, 9, 59), "1.00", ins=datetime(2026, 12, 31, 10, 0, 40)),
    ]
    lag = kpis.ingest_lag(hot_df(spark, rows)).collect()
    assert len(lag) == 1 and lag[0]["max_lag_ms"] == 100000 and lag[0]["avg_lag_ms"] == 49750.0
    breaches = kpis.lag_breaches(hot_df(spark, rows), 30).collect()
    assert [(r["breaches"], r["tx_count"]) for r in breaches] == [(1, 2)]


def test_consumer_backlog_fills_missing_commits(spark):
    msgs = spark.createDataFrame(
        [(p, o, datetime(2026, 12, 31), "{}") for p in (0, 1) for o in range(5)],
        "msg_partition int, msg_offset bigint, published_at timestamp, raw string",
    )
    commits = spark.createDataFrame(
        [("hot-ingest", 0, 3, datetime(2026, 12, 31)), ("hot-ingest", 0, 5, datetime(2026, 12, 31)),
         ("archive-sink", 1, 1, datetime(2026, 12, 31))],
        "group_id string, msg_partition int, committed_offset bigint, committed_at timestamp",
    )
    got = {(r["group_id"], r["msg_partition"]): r["backlog"] for r in kpis.consumer_backlog(msgs, commits, 3).collect()}
    assert got == {("hot-ingest", 0): 0, ("hot-ingest", 1): 5, ("archive-sink", 0): 5, ("archive-sink", 1): 4}
    flags = {r["backlog"]: r["breach"] for r in kpis.consumer_backlog(msgs, commits, 4).collect()}
    assert flags == {0: False, 5: True, 4: False}


def test_null_keys_never_match_in_the_federated_join(spark):
    ts = datetime(2026, 12, 1)
    hot = hot_df(spark, [hot_row("a", ts, "1.00"), hot_row("b", ts, "2.00", region="BD")])
    cold = cold_df(spark, [cold_row("a", ts, 0.1), cold_row("x", ts, 0.2), cold_row("n", ts, 5.0, region=None),
                           cold_row("m", ts, None, region="HP")])
    got = {(r["region"], r["category"]): r for r in tiers.federated_revenue(hot, cold).collect()}
    assert got[("HN", "dairy")]["revenue_historical"] == D("0.30"), "cold money is conformed exactly"
    assert got[("HN", "dairy")]["total_transactions"] == 3
    assert got[("BD", "dairy")]["revenue_historical"] == D("0.00")
    assert got[(None, "dairy")]["revenue_realtime"] == D("0.00")
    assert got[("HP", "dairy")]["total_revenue"] == D("0.00")
    assert len(got) == 4


def test_cut_off_row_counts_once_in_bounded_union(spark):
    cut = datetime(2026, 12, 30, 23, 59, 59)
    hot = hot_df(spark, [hot_row("a", cut, "1.00")])
    cold = cold_df(spark, [cold_row("a", cut, 1.0), cold_row("b", datetime(2026, 12, 2), 1.0),
                           cold_row("old", datetime(2026, 11, 1), 1.0), cold_row("nt", None, 1.0)])
    assert tiers.union_tiers(hot, cold).count() == 5
    bounded = tiers.union_tiers_bounded(hot, cold, AS_OF).collect()
    assert sorted(r["transaction_id"] for r in bounded) == ["a", "b"]
    rebuilt = tiers.rebuild_hourly_rollup(hot, cold, AS_OF)
    assert rebuilt.agg(F.sum("tx_count")).first()[0] == 3


def test_conform_repairs_invalid_utf8(spark):
    cold = spark.createDataFrame([(bytearray(b"A\xffB"),)], "transaction_id binary")
    for c in HISTORY.fields:
        if c.name != "transaction_id":
            cold = cold.withColumn(c.name, F.lit(None).cast(c.dataType))
    got = tiers.conform_tier(cold).first()["transaction_id"]
    assert got == "A�B"


def test_rollup_pairs_agree_and_compaction_keeps_totals(spark, sf001):
    from tillpoint.sources.tables import read_table

    hot = read_table(spark, sf001, "pos_hot")
    hourly = rollups.hourly_rollup(hot)
    assert kpis.count_transactions(hot).first()[0] == kpis.count_from_rollup(hourly).first()[0]
    assert kpis.revenue_by_region(hot).collect() == kpis.revenue_by_region_rollup(hourly).collect()
    assert kpis.sales_by_category(hot).collect() == kpis.sales_by_category_rollup(hourly).collect()
    partials = read_table(spark, sf001, "hourly_partials")
    before = partials.agg(F.sum("revenue"), F.sum("units_sold"), F.sum("tx_count")).first()
    after = rollups.compact_hourly(partials).agg(F.sum("revenue"), F.sum("units_sold"), F.sum("tx_count")).first()
    assert tuple(before) == tuple(after)


def test_product_compaction_keeps_one_row_per_storage_key(spark):
    rows = [
        (datetime(2026, 11, 14).date(), "SKU_1019", "Old name", "drinking_yogurt", D("1.00"), 1, 1),
        (datetime(2026, 11, 14).date(), "SKU_1019", "New name", "drinking_yogurt", D("2.00"), 2, 1),
        (datetime(2026, 11, 14).date(), "SKU_1019", "New name", "drinking_yogurt", D("2.00"), 2, 1),
    ]
    from tillpoint.schema import PRODUCT_PARTIALS

    partials = spark.createDataFrame(rows, PRODUCT_PARTIALS)
    assert rollups.resum_product(partials).count() == 2
    (row,) = rollups.compact_product(partials).collect()
    assert row["product_name"] == "Old name" and row["revenue"] == D("5.00") and row["tx_count"] == 3


def test_preaggregate_answers_equal_raw_answers(spark, sf001):
    from tillpoint.sources.tables import read_table

    cube = tiers.union_tiers(read_table(spark, sf001, "pos_hot"), read_table(spark, sf001, "pos_history"))
    pre = metrics.metric_preaggregate(cube)
    names = ["revenue", "units_sold", "transaction_count", "avg_basket_size"]
    for dims in ([], ["region"], ["category", "store_type"]):
        raw = {tuple(r[:len(dims)]): r for r in metrics.metric_query(cube, names, dims).collect()}
        fast = {tuple(r[:len(dims)]): r for r in metrics.query_preaggregate(pre, names, dims).collect()}
        assert raw.keys() == fast.keys()
        for k in raw:
            for m in names[:3]:
                assert raw[k][m] == fast[k][m]
            a, b = raw[k]["avg_basket_size"], fast[k]["avg_basket_size"]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)


def test_metric_ratio_is_null_without_rows_or_revenue(spark):
    ts = datetime(2026, 12, 1)
    cold = cold_df(spark, [cold_row("x", ts, None, region="CT"), cold_row("y", ts, 4.0)])
    got = {r["region"]: r["avg_basket"] for r in metrics.metric_ratio(tiers.conform_tier(cold)).collect()}
    assert got == {"CT": None, "HN": 4.0}


def test_metric_by_time_grains(spark):
    ts = datetime(2026, 12, 31, 13, 45, 12)
    tx = tiers.hot_columns(hot_df(spark, [hot_row("a", ts, "1.00"), hot_row("b", None, "2.00")]))
    for grain, want in [("minute", datetime(2026, 12, 31, 13, 45)), ("month", datetime(2026, 12, 1))]:
        got = {r["time"] for r in metrics.metric_by_time(tx, ["revenue"], grain).collect()}
        assert got == {want, None}
    with pytest.raises(ValueError):
        metrics.metric_by_time(tx, ["revenue"], "fortnight")


def test_price_snapping_and_enrichment(spark):
    lines = spark.createDataFrame(
        [(1, "POS_1", "SKU_1", 2, 28250.0, "HN", "supermarket", datetime(2026, 12, 31)),
         (2, "POS_1", "SKU_1 ", 1, 28750.0, "HN", "supermarket", datetime(2026, 12, 31)),
         (3, "POS_1", "sku_1", None, 28749.99, "HN", "supermarket", datetime(2026, 12, 31)),
         (4, "POS_1", "SKU_1", 1, None, "HN", "supermarket", datetime(2026, 12, 31))],
        "line_id bigint, pos_id string, product_id string, quantity int, list_price double, "
        "region string, store_type string, requested_at timestamp",
    )
    priced = {r["line_id"]: r for r in pricing.price_lines(lines).collect()}
    assert priced[1]["unit_price"] == D("28000.00") and priced[1]["total_amount"] == D("56000.00")
    assert priced[2]["unit_price"] == D("29000.00")
    assert priced[3]["unit_price"] == D("28500.00") and priced[3]["total_amount"] is None
    assert priced[4]["unit_price"] is None
    catalog = spark.createDataFrame([("SKU_1", "Milk", "dairy", 27000, 30000)],
                                    "product_id string, product_name string, category string, min_price bigint, max_price bigint")
    enriched = {r["line_id"]: r for r in pricing.enrich_products(lines, catalog).collect()}
    assert enriched[1]["product_name"] == "Milk" and enriched[2]["product_name"] is None
    checked = pricing.publish_checks(pricing.enrich_products(pricing.price_lines(lines), catalog))
    ok = [r["transaction_id"] for r in pricing.sale_transactions(checked).collect()]
    assert ok == ["SR-1"]
    assert pricing.rejected_lines(checked).count() == 3


def test_conform_money_equals_the_decimal_cast(spark):
    import random

    from tillpoint.functions.money import conform_money

    rng = random.Random(7)
    values = [rng.uniform(-1e6, 1e6) for _ in range(20000)]
    values += [x / 1000 for x in range(-20000, 20000, 5)]
    values += [round(rng.uniform(0, 1e9), 3) for _ in range(20000)]
    values += [0.285, 1.005, 2.675, 1.015, -1.005, -0.285, 0.0, -0.0, 1e11 + 0.005,
               123456789.125, 0.125, 5e-324, 999999999999.995, 1e-7, 8500.000000000002]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    cast = F.col("x").cast("decimal(15,2)")
    assert df.where(~conform_money("x").eqNullSafe(cast)).count() == 0


def test_semantic_names_and_sql_views(spark, sf001):
    from tillpoint.plans import batch, views

    views.register_views(spark, sf001, prefix="t_")
    by_sql = spark.sql(
        """
        WITH h AS (SELECT region, category, SUM(total_amount) AS revenue, COUNT(*) AS n
                   FROM t_pos_hot GROUP BY region, category),
             c AS (SELECT region, category, SUM(CAST(total_amount AS DECIMAL(15,2))) AS revenue,
                          COUNT(*) AS n
                   FROM t_pos_history GROUP BY region, category)
        SELECT COALESCE(h.region, c.region) AS region, COALESCE(h.category, c.category) AS category,
               CAST(COALESCE(h.revenue, 0) + COALESCE(c.revenue, 0) AS DECIMAL(38,2)) AS total_revenue
        FROM h FULL OUTER JOIN c ON h.region = c.region AND h.category = c.category
        """
    )
    got = batch.federated_total_revenue(spark, sf001)
    assert got.exceptAll(by_sql).count() == 0 and by_sql.exceptAll(got).count() == 0
    cube = spark.table("t_pos_transactions")
    camel = metrics.metric_query(cube, ["revenue", "unitsSold", "avgBasketSize"], ["storeType"])
    snake = metrics.metric_query(cube, ["revenue", "units_sold", "avg_basket_size"], ["store_type"])
    assert camel.columns == ["storeType", "revenue", "unitsSold", "avgBasketSize"]
    assert camel.toDF(*snake.columns).exceptAll(snake).count() == 0


def test_conform_money_treats_nan_and_infinity_as_missing(spark):
    from tillpoint.functions.money import conform_money

    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (1.5,)], "x double")
    assert [r[0] for r in df.select(conform_money("x")).collect()] == [None, None, None, D("1.50")]


def test_audits_on_built_rows(spark):
    from tillpoint.operators import audits

    ts = datetime(2026, 12, 30, 10)
    hot = hot_df(spark, [
        hot_row("a", ts, "1.00", ins=datetime(2026, 12, 30, 10, 0, 1)),
        hot_row("a", ts, "1.00", ins=datetime(2026, 12, 30, 10, 5, 0)),
        hot_row("", datetime(1970, 1, 1), "0.00"),
        hot_row("", datetime(1970, 1, 1), "0.00"),
        hot_row("", datetime(1970, 1, 1), "0.00"),
        hot_row("b", ts, "2.00"),
    ])
    dups = [(r["transaction_id"], r["copies"]) for r in audits.duplicate_transactions(hot).collect()]
    assert dups == [("", 3), ("a", 2)]
    cold = cold_df(spark, [cold_row("a", ts, 1.0), cold_row(None, ts, 1.0), cold_row("a", ts, 1.0)])
    overlap = {r["date"].isoformat(): (r["hot_ids"], r["also_cold"]) for r in audits.tier_overlap(hot, cold).collect()}
    assert overlap == {"2026-12-30": (2, 1), "1970-01-01": (1, 0)}


def test_backlog_of_many_groups(spark):
    messages = spark.createDataFrame([(0, 9), (1, 4)], "msg_partition int, msg_offset bigint")
    commits = spark.range(12_000).select(
        F.concat(F.lit("g"), "id").alias("group_id"), F.lit(0).alias("msg_partition"), F.lit(4).cast("long").alias("committed_offset")
    )
    got = kpis.consumer_backlog(messages, commits, limit=5)
    assert got.count() == 24_000
    assert {tuple(r) for r in got.where("group_id = 'g7'").collect()} == {("g7", 0, 6, True), ("g7", 1, 5, False)}


def test_huge_amounts_are_missing_amounts(spark):
    lines = spark.createDataFrame([(1, 2, 1e15), (2, 2, 1000.0)], "line_id bigint, quantity int, list_price double")
    assert [r[0] for r in pricing.price_lines(lines).orderBy("line_id").select("total_amount").collect()] == [None, Decimal("2000.00")]
    cold = cold_df(spark, [cold_row("a", datetime(2026, 12, 1), 1e14), cold_row("b", datetime(2026, 12, 1), 5.0)])
    assert tiers.conform_tier(cold).agg(F.sum("total_amount")).first()[0] == Decimal("5.00")


def test_unlisted_regions_are_published(spark):
    row = spark.createDataFrame([("Milk", 1, 10.0, "XX", "kiosk")], "product_name string, quantity int, list_price double, region string, store_type string")
    assert pricing.publish_checks(row).first()["reasons"] == []
