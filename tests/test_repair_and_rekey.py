"""Repairing rejected messages and moving a topic to new partitions, against plain Python."""

from __future__ import annotations

import glob
import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tillpoint.plans import storage
from tillpoint.schema import MESSAGES, MONEY_FIELDS, REGIONS, TEXT_FIELDS, TX_COLUMNS
from tillpoint.sources import envelope, rekey
from tillpoint.sources.tables import read_table

KEY = ("msg_partition", "msg_offset")
SALE = {
    "transaction_id": "t-1", "pos_id": "POS_1", "product_id": "SKU_1", "product_name": "Milk", "category": "dairy",
    "quantity": 3, "unit_price": 8500.5, "total_amount": 25501.5, "region": "HN", "store_type": "mini_mart",
    "timestamp": 1798156950345,
}
GONE = object()


def _message(schema=True, **changes) -> str:
    payload = {k: v for k, v in {**SALE, **changes}.items() if v is not GONE}
    return json.dumps({"schema": {"type": "struct"}, "payload": payload} if schema else {"payload": payload})


def _messages(spark, raws):
    start = datetime(2026, 12, 31)
    return spark.createDataFrame([(0, i, start + timedelta(seconds=i), r) for i, r in enumerate(raws)], MESSAGES)


def _decoded(messages):
    rows = envelope.decode_for_repair(messages, keep=(*KEY, "raw"))
    return rows.where(~F.col("accepted")), rows.where("accepted")


# Made-up messages: what the message lacks, and the value that the repair gives it.
REPAIRABLE = [
    (_message(schema=False), {}),
    (_message(quantity="3"), {"quantity": 3}),
    (_message(unit_price="85e2", total_amount="-0.5"), {"unit_price": 8500.0, "total_amount": -0.5}),
    (_message(category=None), {"category": "dairy"}),
    (_message(category=GONE, schema=False), {"category": "dairy"}),
    (_message(region=GONE), {"region": "DN"}),
    (_message(store_type=None), {"store_type": "convenience"}),
]
HOPELESS = [
    (_message(quantity="3.0"), "quantity"),
    (_message(quantity=" 3"), "quantity"),
    (_message(quantity="3\n"), "quantity"),
    (_message(quantity="3000000000"), "quantity"),
    (_message(unit_price="NaN"), "unit_price"),
    (_message(category=5), "category"),
    (_message(category=None, product_id="SKU_2"), "category"),
    (_message(region=None, pos_id="POS_2"), "region"),
    (_message(region=None, pos_id=None), "pos_id, region"),
    (_message(timestamp=None), "timestamp"),
    ('{"payload": [1]}', "payload"),
    ('{"payload": {"region": "H', "not valid JSON"),
    (None, "not valid JSON"),
]
# DN and HN are equally frequent in accepted messages of this till, so the lower one counts.
ACCEPTED = [
    _message(region="HN", store_type="convenience"),
    _message(region="DN", store_type="convenience"),
    _message(region="HN"),
    _message(region="DN", store_type="convenience"),
]


def _accepted(payload) -> bool:
    if not isinstance(payload, dict) or any(payload.get(c) is None for c in TX_COLUMNS):
        return False
    whole = lambda v, bits: type(v) is int and -(2**bits) <= v < 2**bits
    return (
        all(isinstance(payload[c], str) for c in TEXT_FIELDS)
        and all(type(payload[c]) in (int, float) for c in MONEY_FIELDS)
        and whole(payload["quantity"], 31)
        and whole(payload["timestamp"], 53)
    )


def _parse(raw):
    try:
        message = json.loads(raw)
    except (ValueError, TypeError):
        return {}
    return message if isinstance(message, dict) else {}


def test_rekeyed_topic_keeps_each_region_in_order(spark, sf001, scratch_dir):
    rows = storage.rekey_topic(spark, sf001, store_dir=scratch_dir).collect()
    old = {(r["msg_partition"], r["msg_offset"]): r for r in read_table(spark, sf001, "pos_messages").collect()}
    assert len(rows) == len(old)
    placed, partitions = defaultdict(list), defaultdict(set)
    for r in rows:
        key = (r["msg_partition"], r["msg_offset"])
        payload = _parse(old[key]["raw"]).get("payload")
        region = payload.get("region") if isinstance(payload, dict) else None
        assert r["region"] == (region if isinstance(region, str) else None) and r["raw"] == old[key]["raw"]
        placed[r["new_partition"]].append((r["new_offset"], (old[key]["published_at"], *key)))
        if r["region"] is not None:
            partitions[r["region"]].add(r["new_partition"])
    for records in placed.values():
        records.sort()
        assert [offset for offset, _ in records] == list(range(len(records)))
        assert [order for _, order in records] == sorted(order for _, order in records)
    assert all(len(p) == 1 for p in partitions.values())
    assert len({min(partitions[r]) for r in REGIONS}) == len(REGIONS)
    assert set(placed) <= set(range(rekey.PARTITIONS))
    assert glob.glob(f"{scratch_dir}/topic/records/new_partition=0/*.gz.parquet")


def test_offsets_have_no_gaps_over_many_segments(spark, scratch_dir):
    # Made-up messages: one region has most of them, and all are published at three instants.
    start = datetime(2026, 12, 31)
    raws = [_message(region="HN" if i % 4 else "Hanoi") for i in range(400)]
    messages = spark.createDataFrame([(i % 3, i, start + timedelta(hours=i % 3), r) for i, r in enumerate(raws)], MESSAGES)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rekey.rekey_topic(messages, f"{scratch_dir}/topic")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    topic = rekey.read_topic(spark, f"{scratch_dir}/topic").where("key = 'HN'").orderBy("new_offset").collect()
    assert len(glob.glob(f"{scratch_dir}/topic/records/new_partition=0/*.parquet")) > 1
    assert [r["new_offset"] for r in topic] == list(range(300))
    order = [(r["published_at"], r["msg_partition"], r["msg_offset"]) for r in topic]
    assert order == sorted(order)


def test_an_empty_topic_stays_empty(spark, scratch_dir):
    rekey.rekey_topic(spark.createDataFrame([], MESSAGES), f"{scratch_dir}/topic")
    assert rekey.read_topic(spark, f"{scratch_dir}/topic").count() == 0
