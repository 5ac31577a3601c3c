"""Envelope encoding and the lenient, strict and validating decoders."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillpoint.schema import ENVELOPE_SCHEMA_JSON, TX_COLUMNS
from tillpoint.sources import envelope
from tillpoint.sources.tables import read_table

GOOD = {
    "transaction_id": "t-1",
    "pos_id": "POS_00001",
    "product_id": "SKU_1001",
    "product_name": "Sữa tươi 1L",
    "category": "dairy",
    "quantity": 3,
    "unit_price": 8500.125,
    "total_amount": 25500.0,
    "region": "HN",
    "store_type": "supermarket",
    "timestamp": 1798156950345,
}
SCHEMA = json.loads(ENVELOPE_SCHEMA_JSON)


def _msg(raw, offset):
    return (0, offset, datetime(2026, 12, 31), raw)


def _messages(spark, raws):
    return spark.createDataFrame(
        [_msg(r, i) for i, r in enumerate(raws)],
        "msg_partition int, msg_offset bigint, published_at timestamp, raw string",
    )


def _env(payload=None, schema=True, **changes):
    body = {} if not schema else {"schema": SCHEMA}
    if payload is not False:
        p = dict(GOOD if payload is None else payload)
        p.update(changes)
        for k, v in list(p.items()):
            if v is KeyError:
                del p[k]
        body["payload"] = p
    return json.dumps(body, ensure_ascii=False)


# Made-up messages covering each kind of dirt the topic carries.
CASES = [
    _env(),  # 0 clean
    _env(quantity="3"),  # 1 quantity sent as text
    _env(region=None),  # 2 null member
    _env(payload=False),  # 3 no payload
    _env(schema=False),  # 4 no schema
    '{"schema": {"type": "struct"}, "payload": {"transaction_id": "t-9", "quan',  # 5 truncated
    _env(store_type=KeyError),  # 6 absent member
    _env(category="Dairy "),  # 7 enum in wrong case with a space
    _env(unit_price="8500"),  # 8 money as text
    _env(quantity=300, total_amount=1.0),  # 9 odd quantity and total
    json.dumps({"schema": SCHEMA, "payload": GOOD}, ensure_ascii=True),  # 10 \\u escapes
    _env(quantity=2.0),  # 11 quantity as a non-integer number
    "[1, 2, 3]",  # 12 valid JSON, not an object
    '{"payload": {"pos_id": "a", "pos_id": "b"}}',  # 13 repeated key, still valid JSON
]


def _by_offset(df):
    return {r["msg_offset"]: r for r in df.collect()}


def test_lenient_decode_defaults(spark):
    rows = _by_offset(envelope.decode_envelope(_messages(spark, CASES)))
    assert 5 not in rows, "unparsable messages give no row"
    assert rows[0]["quantity"] == 3 and rows[0]["unit_price"] == Decimal("8500.13")
    assert rows[0]["timestamp"] == datetime(2026, 12, 25, 0, 2, 30, 345000)
    assert rows[0]["product_name"] == "Sữa tươi 1L"
    assert rows[1]["quantity"] == 0
    assert rows[2]["region"] == ""
    blank = rows[3]
    assert blank["transaction_id"] == "" and blank["quantity"] == 0
    assert blank["total_amount"] == Decimal("0.00")
    assert blank["timestamp"] == datetime(1970, 1, 1)
    assert rows[4]["transaction_id"] == "t-1", "a missing schema does not matter"
    assert rows[6]["store_type"] == ""
    assert rows[7]["category"] == "Dairy "
    assert rows[8]["unit_price"] == Decimal("0.00")
    assert rows[9]["quantity"] == 300 and rows[9]["total_amount"] == Decimal("1.00")
    assert rows[10]["product_name"] == "Sữa tươi 1L"
    assert rows[11]["quantity"] == 2
    assert rows[12]["transaction_id"] == ""
    assert 13 in rows


def test_strict_decode_accepts_only_complete_envelopes(spark):
    rows = _by_offset(envelope.decode_envelope_strict(_messages(spark, CASES)))
    assert len(rows) == len(CASES)
    accepted = {o for o, r in rows.items() if r["accepted"]}
    assert accepted == {0, 7, 9, 10}
    for o, r in rows.items():
        assert (r["error"] is None) == r["accepted"]
        if not r["accepted"]:
            assert all(r[c] is None for c in TX_COLUMNS)
    assert rows[0]["unit_price"] == 8500.125, "money as double exactly as sent"
    assert "quantity" in rows[1]["error"]
    assert "schema" in rows[4]["error"]
    assert "payload" in rows[3]["error"]
    assert "JSON" in rows[5]["error"]


def test_validation_names_every_failing_field(spark):
    rows = _by_offset(envelope.validate_transactions(_messages(spark, CASES)))
    assert 5 not in rows
    assert rows[0]["valid"] and rows[0]["errors"] == []
    assert rows[1]["errors"] == ["quantity"]
    assert rows[2]["errors"] == ["region"]
    assert rows[3]["errors"] == sorted(TX_COLUMNS)
    assert rows[7]["errors"] == ["category"]
    assert rows[8]["errors"] == ["unit_price"]
    assert rows[11]["errors"] == ["quantity"]
    for r in rows.values():
        assert r["errors"] == sorted(r["errors"])
        assert r["valid"] == (len(r["errors"]) == 0)


def test_encode_then_decode_returns_the_rows(spark, sf001):
    hot = read_table(spark, sf001, "pos_hot").select(*TX_COLUMNS)
    values = envelope.encode_envelope(hot).withColumnRenamed("value", "raw")
    decoded = envelope.decode_envelope(values, keep=())
    assert decoded.exceptAll(hot).count() == 0
    assert hot.exceptAll(decoded).count() == 0
    one = json.loads(values.first()["raw"])
    assert set(one) == {"schema", "payload"}
    assert one["schema"] == SCHEMA
    assert set(one["payload"]) == set(TX_COLUMNS)


@pytest.mark.parametrize("case", [0, 7, 10])
def test_strict_decode_of_encoded_rows(spark, case):
    raw = _messages(spark, [CASES[case]])
    strict = envelope.accepted_rows(envelope.decode_envelope_strict(raw))
    lenient = envelope.decode_envelope(raw)
    a = strict.select(*[F.col(c) for c in TX_COLUMNS if c not in ("unit_price", "total_amount")])
    b = lenient.select(*[F.col(c) for c in TX_COLUMNS if c not in ("unit_price", "total_amount")])
    assert a.collect() == b.collect()


def test_valid_records_pass_on_typed_and_invalid_ones_route_out(spark):
    checked = envelope.validate_transactions(_messages(spark, CASES))
    valid = envelope.valid_records(checked).collect()
    assert {r["transaction_id"] for r in valid} == {"t-1"}
    assert all(r["unit_price"] == Decimal("8500.13") for r in valid)
    invalid = {r["msg_offset"]: r["errors"] for r in envelope.invalid_records(checked).collect()}
    assert invalid[1] == ["quantity"] and 0 not in invalid and 5 not in invalid


def test_integers_must_fit_their_columns(spark):
    raws = [_env(quantity=2**40), _env(timestamp=10**30)]
    rows = _by_offset(envelope.decode_envelope_strict(_messages(spark, raws)))
    assert not rows[0]["accepted"] and "quantity" in rows[0]["error"]
    assert not rows[1]["accepted"] and "timestamp" in rows[1]["error"]


def test_validation_takes_integers_of_any_size(spark):
    raws = [_env(quantity=q) for q in (2**40, -(2**31) - 1, 10**30, 12345678901234567890123, 5.0, 1.5)] + [_env(timestamp=10**25)]
    rows = _by_offset(envelope.validate_transactions(_messages(spark, raws)))
    assert [rows[i]["errors"] for i in range(7)] == [[], [], [], [], ["quantity"], ["quantity"], []]
    assert rows[0]["quantity"] is None and rows[6]["timestamp"] is None


def test_text_after_a_document_makes_it_invalid(spark):
    texts = ['{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1}}', "1 2", "1,2", "[1] ]", "", "null", " [1] ", '"x"', '{"a":"]"}', None]
    got = envelope.parse_messages(_messages(spark, texts)).orderBy("msg_offset").select(F.col("_v").isNotNull()).collect()
    assert [r[0] for r in got] == [False] * 7 + [True] * 4 + [False]
    assert envelope.decode_envelope(_messages(spark, texts)).count() == 4


def test_times_out_of_range_are_defaulted_or_rejected(spark):
    nanos = _messages(spark, [_env(timestamp=1798156950345000000), _env(timestamp=1798156950345000)])
    hot = envelope.decode_envelope(nanos).orderBy("msg_offset").select(F.unix_millis("timestamp")).collect()
    assert [r[0] for r in hot] == [0, 1798156950345000]
    strict = envelope.decode_envelope_strict(nanos).orderBy("msg_offset").select("accepted", "error").collect()
    assert [r["accepted"] for r in strict] == [False, True] and "timestamp" in strict[0]["error"]
