"""Table writers and readers: round trips, idempotent batches, layouts, pruning."""

from __future__ import annotations

import glob
import json
import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tests.conftest import data_root
from tillpoint.operators import kpis, metrics, tiers
from tillpoint.plans import storage
from tillpoint.plans.defaults import NIGHTLY_LOADS
from tillpoint.schema import HISTORY, HOT, TX_COLUMNS
from tillpoint.sources import envelope, export, history, preaggregate, publish, store
from tillpoint.sources.tables import read_table


def _bag_equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_json_lines_round_trip(spark, sf0001, scratch_dir):
    rows = read_table(spark, sf0001, "pos_hot")
    # Made-up long non-ASCII name to check text survives byte for byte.
    odd = spark.createDataFrame(
        [("t", "p", "s", "Sữa " * 3000, "dairy", 1, Decimal("0.01"), Decimal("12345678901.23"), "HN",
          "mini_mart", datetime(2026, 12, 31, 1, 2, 3, 456789), datetime(2026, 12, 31, 1, 2, 4))],
        HOT,
    )
    data = rows.unionByName(odd)
    path = f"{scratch_dir}/out.jsonl"
    export.export_json_lines(data, path)
    back = export.read_json_lines(spark, path, HOT)
    assert _bag_equal(back, data)
    first = open(sorted(glob.glob(f"{path}/part-*"))[0], encoding="utf-8").readline()
    assert set(json.loads(first)) == {f.name for f in HOT.fields}


def test_published_messages_decode_to_their_rows(spark, sf0001, scratch_dir):
    rows = read_table(spark, sf0001, "pos_hot")
    path = f"{scratch_dir}/topic"
    publish.publish_events(rows, path)
    assert glob.glob(f"{path}/*.gz"), "messages are gzip-compressed"
    values = publish.read_published(spark, path).withColumnRenamed("value", "raw")
    assert values.count() == rows.count()
    decoded = envelope.decode_envelope(values, keep=())
    assert _bag_equal(decoded, rows.select(*TX_COLUMNS))


def test_layouts_keep_odd_partition_values(spark, scratch_dir):
    ts = datetime(2026, 12, 3, 10)
    # Made-up cold rows with null, empty and badly spaced keys.
    rows = [
        ("a", "p", "s", "n", "dairy", 1, 1.0, 1.0, None, "x", ts, ts, None),
        ("b", "p", "s", "n", "", 1, 1.0, 1.0, "", "x", ts, ts, "app"),
        ("c", "p", "s", "n", " Dairy", 1, 1.0, 1.0, "HCM ", "x", None, ts, None),
    ]
    df = spark.createDataFrame(rows, HISTORY)
    for layout in history.LAYOUTS:
        path = f"{scratch_dir}/{layout}"
        history.write_history(df, path, layout=layout)
        assert _bag_equal(history.history_columns(history.read_history(spark, path)), df)
    mixed = history.read_mixed_layouts(spark, [f"{scratch_dir}/region_category", f"{scratch_dir}/day"])
    assert mixed.count() == 6


def test_scan_prunes_day_folders(spark, sf001, scratch_dir):
    cold = read_table(spark, sf001, "pos_history")
    path = f"{scratch_dir}/history"
    history.write_history(cold, path, layout="day")
    got = history.scan_tier(spark, path, "2026-12-01 00:00:00", "2026-12-08 00:00:00")
    ts = F.col("timestamp")
    want = cold.where((ts >= F.lit(datetime(2026, 12, 1))) & (ts < F.lit(datetime(2026, 12, 8))))
    assert _bag_equal(got, want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(p_day" in plan
    assert "GreaterThanOrEqual(timestamp" in plan


def test_evolved_files_read_as_one_table(spark, sf001, scratch_dir):
    cold = read_table(spark, sf001, "pos_history")
    change = F.lit(datetime(2026, 11, 1))
    older = cold.where(F.col("committed_at") < change)
    newer = cold.where(F.col("committed_at") >= change)
    older.drop("channel").write.parquet(f"{scratch_dir}/older")
    newer.write.parquet(f"{scratch_dir}/newer")
    back = history.read_evolved(spark, [f"{scratch_dir}/older", f"{scratch_dir}/newer"])
    assert _bag_equal(back, cold.withColumn("channel", F.when(F.col("committed_at") >= change, F.col("channel"))))


def test_generations_never_overwrite(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/rollup"
    first = storage.compact_hourly_rollup(spark, sf0001, store_dir=scratch_dir)
    second = storage.compact_hourly_rollup(spark, sf0001, store_dir=scratch_dir)
    assert len(store.list_dirs(spark, f"{scratch_dir}/hourly_rollup")) == 2
    assert _bag_equal(first, second)
    assert store.latest_generation(spark, f"{scratch_dir}/hourly_rollup").endswith(
        store.list_dirs(spark, f"{scratch_dir}/hourly_rollup")[-1]
    )
    assert not os.path.exists(root)


def test_price_and_publish_routes_rejects(spark, sf001, scratch_dir):
    published = storage.price_and_publish(spark, sf001, store_dir=scratch_dir)
    lines = read_table(spark, sf001, "sale_requests")
    catalog = read_table(spark, sf001, "product_catalog")
    ok = lines.join(catalog.select("product_id"), "product_id").where(
        F.col("quantity").isNotNull() & F.col("list_price").isNotNull()
    )
    assert published.count() == ok.count()
    rejected = spark.read.json(f"{scratch_dir}/rejected")
    assert rejected.count() == lines.count() - ok.count()
    assert published.select("transaction_id").distinct().count() == published.count()


def test_repeated_history_loads_add_only_new_rows(spark, scratch_dir):
    def row(offset, hour):
        return (0, offset, f"t{offset}", "p", "s", "n", "dairy", 1, 1.0, 1.0, "HN", "x", datetime(2026, 12, 3, hour))

    schema = "msg_partition int, msg_offset bigint, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in HISTORY.fields if f.name in TX_COLUMNS
    )
    path = f"{scratch_dir}/history"
    topic = [row(0, 1), row(1, 9), row(2, 20)]

    def load(as_of):
        stamp = history.load_history(spark.createDataFrame(topic, schema), path, as_of)
        cold = history.read_cold(spark, path)
        return {r[0] for r in cold.where(F.col("committed_at") == F.lit(stamp)).select("transaction_id").collect()}

    assert load("2026-12-04 12:00:00") == {"t0", "t1"}
    assert load("2026-12-04 12:00:00") == set()
    topic += [row(3, 2), row(4, 23)]  # one late event, one still hot
    assert load("2026-12-04 12:00:00") == {"t3"}
    assert load("2026-12-04 22:00:00") == {"t2"}
    assert history.read_cold(spark, path).count() == 4
    assert history.scan_tier(spark, path, "2026-12-03 00:00:00", "2026-12-03 09:00:00").count() == 2


def test_error_outputs_hold_every_rejected_message(spark, sf0001, scratch_dir):
    from tillpoint.plans import batch

    jobs = {"accepted": batch.decode_envelope_strict, "valid": batch.validate_transactions, "broken": batch.split_broken}
    for flag, job in jobs.items():
        path = f"{scratch_dir}/{flag}"
        rows = job(spark, sf0001, store_dir=path)
        for value in ("true", "false"):
            stored = spark.read.parquet(f"{path}/{flag}={value}").count()
            assert stored == rows.where(f"{flag} = {value}").count() > 0
    valid = spark.read.parquet(f"{scratch_dir}/valid/valid=true")
    assert set(TX_COLUMNS) <= set(valid.columns)
    assert "raw" in spark.read.parquet(f"{scratch_dir}/broken/broken=true").columns


def test_nightly_loads_take_each_message_once(spark, sf001, scratch_dir):
    cold = storage.nightly_history_load(spark, sf001, store_dir=scratch_dir)
    strict = envelope.decode_envelope_strict(read_table(spark, sf001, "pos_messages"), keep=("published_at",))
    # The first night by which a message is published and its event a day old takes it.
    nights = F.array(*[F.lit(n).cast("timestamp") for n in NIGHTLY_LOADS])
    due = F.filter(nights, lambda n: (F.col("published_at") < n) & (F.col("timestamp") < n - F.expr("INTERVAL 1 DAY")))
    taken = envelope.accepted_rows(strict).withColumn("committed_at", F.get(due, 0)).where("committed_at is not null")
    want = taken.select(*TX_COLUMNS, "committed_at", F.to_date("timestamp").alias("event_date"))
    assert want.select("committed_at").distinct().count() > 1
    assert _bag_equal(cold, want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_from_refreshed_preaggregate_equals_raw_answer(spark, tables):
    folder = f"{data_root()}/{tables}"
    got = storage.refresh_preaggregate(spark, folder)
    cube = tiers.union_tiers(read_table(spark, folder, "pos_hot"), read_table(spark, folder, "pos_history"))
    measures = ["revenue", "units_sold", "transaction_count", "avg_basket_size"]
    raw = metrics.metric_by_time(cube, measures, "month", ["region", "category"])
    assert _bag_equal(got, raw.select(F.to_date("time").alias("month"), "region", "category", *measures))


def test_preaggregate_refresh_run_twice_adds_nothing(spark, sf0001, scratch_dir):
    rows = tiers.arrivals(read_table(spark, sf0001, "pos_hot"), read_table(spark, sf0001, "pos_history"))
    for until in ("2026-12-01 00:00:00", "2026-12-01 00:00:00", "2028-01-01 00:00:00", "2027-06-01 00:00:00"):
        preaggregate.refresh(rows, scratch_dir, until)
    assert len(store.list_dirs(spark, scratch_dir)) == 2
    assert preaggregate.read(spark, scratch_dir).agg(F.sum("transaction_count")).first()[0] == rows.count()


def test_growth_compares_adjacent_months_only(spark):
    hour = lambda month: datetime(2026, month, 5, 7)
    # Made-up partial rows; March is missing in the north, and the south earned nothing in January.
    rows = [("north", hour(1), 60), ("north", hour(1), 40), ("north", hour(2), 125), ("north", hour(4), 10), ("south", hour(1), 0), ("south", hour(2), 5)]
    partials = spark.createDataFrame(rows, "region string, hour timestamp, revenue int")
    got = {(r["region"], r["month"].month): (r["previous_revenue"], r["growth"]) for r in kpis.revenue_growth_by_region(partials).collect()}
    assert got == {
        ("north", 1): (None, None), ("north", 2): (100, 0.25), ("north", 4): (None, None),
        ("south", 1): (None, None), ("south", 2): (0, None),
    }


def test_growth_report_is_the_same_however_much_is_compacted(spark, sf001):
    partials = read_table(spark, sf001, "hourly_partials")
    want = kpis.revenue_growth_by_region(partials)
    for until in ("1970-01-01 00:00:00", "2026-12-01 00:00:00", "2030-01-01 00:00:00"):
        assert _bag_equal(storage.revenue_growth_by_region(spark, sf001, until), want)
