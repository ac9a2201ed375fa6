"""Validation cascade: every reachable error fires, in order, and bad input never throws.

All messages below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import validation as V
from ledgerline.sources.tables import MESSAGES_SCHEMA

ORDERS_TOPIC = "mfg_cdc.public.orders"
INVENTORY_TOPIC = "mfg_cdc.public.inventory"


def order(**over):
    img = {
        "order_id": "ORD-1", "customer_id": "C-1", "product_id": "P-1",
        "quantity": 3, "total_price": 10.5, "status": "PENDING",
        "created_at": "2026-03-01T00:00:00Z", "updated_at": None,
    }
    img.update(over)
    return {k: v for k, v in img.items() if v is not ...}


def envelope(op="c", before=None, after=None, table="orders", lsn=24891000, **extra):
    env = {
        "before": before,
        "after": after if after is not None or op == "d" else order(),
        "source": {"connector": "postgresql", "table": table, "lsn": lsn, "ts_ms": 1},
        "op": op,
        "ts_ms": 1700000000000,
    }
    env.update(extra)
    return json.dumps(env)


CASES = [
    # (name, topic, value, expected error type or None)
    ("plain text", ORDERS_TOPIC, "connector heartbeat", V.JSON_DECODE_ERROR),
    ("single quotes", ORDERS_TOPIC, "{'a': 1}", V.JSON_DECODE_ERROR),
    ("unquoted key", ORDERS_TOPIC, "{a: 1}", V.JSON_DECODE_ERROR),
    ("truncated", ORDERS_TOPIC, '{"before": null, "after": {"order_id"', V.JSON_DECODE_ERROR),
    ("trailing text", ORDERS_TOPIC, envelope() + " extra", V.JSON_DECODE_ERROR),
    ("two documents", ORDERS_TOPIC, envelope() + envelope(), V.JSON_DECODE_ERROR),
    ("NaN literal", ORDERS_TOPIC, '{"a": NaN}', V.JSON_DECODE_ERROR),
    ("null value", ORDERS_TOPIC, None, V.JSON_DECODE_ERROR),
    ("empty value", ORDERS_TOPIC, "", V.JSON_DECODE_ERROR),
    ("array", ORDERS_TOPIC, "[1]", V.INVALID_PAYLOAD_STRUCTURE),
    ("json null", ORDERS_TOPIC, "null", V.INVALID_PAYLOAD_STRUCTURE),
    ("string", ORDERS_TOPIC, '"op"', V.INVALID_PAYLOAD_STRUCTURE),
    ("null payload", ORDERS_TOPIC, '{"payload": null}', V.INVALID_PAYLOAD_STRUCTURE),
    ("no source", ORDERS_TOPIC, json.dumps({"op": "c", "after": order(), "ts_ms": 5}), V.ENVELOPE_VALIDATION_ERROR),
    ("truncate op", ORDERS_TOPIC, envelope(op="t"), V.ENVELOPE_VALIDATION_ERROR),
    ("upper-case op", ORDERS_TOPIC, envelope(op="C"), V.ENVELOPE_VALIDATION_ERROR),
    ("foreign table", ORDERS_TOPIC, envelope(table="shipments"), V.ENVELOPE_VALIDATION_ERROR),
    ("insert without after", ORDERS_TOPIC, envelope(after={}), V.ENVELOPE_VALIDATION_ERROR),
    ("extra envelope member", ORDERS_TOPIC, envelope(extra_field=1), V.ENVELOPE_VALIDATION_ERROR),
    ("null ts_ms", ORDERS_TOPIC, envelope(ts_ms=None), V.ENVELOPE_VALIDATION_ERROR),
    ("negative ts_ms", ORDERS_TOPIC, envelope(ts_ms=-5), V.ENVELOPE_VALIDATION_ERROR),
    ("malformed lsn", ORDERS_TOPIC, envelope(lsn="not-a-number"), V.ENVELOPE_VALIDATION_ERROR),
    ("float lsn", ORDERS_TOPIC, envelope(lsn=1.5), V.ENVELOPE_VALIDATION_ERROR),
    ("lsn high half too big", ORDERS_TOPIC, envelope(lsn="80000000/0"), V.ENVELOPE_VALIDATION_ERROR),
    ("inventory on orders topic", ORDERS_TOPIC,
     envelope(table="inventory", after={"sku": "S", "warehouse_id": "W", "available_stock": 1}),
     V.TOPIC_SOURCE_MISMATCH),
    ("no table, unrelated topic", "plant-events", envelope(table=None), V.UNKNOWN_ENTITY_TYPE),
    ("quantity 0", ORDERS_TOPIC, envelope(after=order(quantity=0)), V.SCHEMA_CONTRACT_VIOLATION),
    ("quantity -50", ORDERS_TOPIC, envelope(after=order(quantity=-50)), V.SCHEMA_CONTRACT_VIOLATION),
    ("quantity 5.5", ORDERS_TOPIC, envelope(after=order(quantity=5.5)), V.SCHEMA_CONTRACT_VIOLATION),
    ("price -0.01", ORDERS_TOPIC, envelope(after=order(total_price=-0.01)), V.SCHEMA_CONTRACT_VIOLATION),
    ("unknown status", ORDERS_TOPIC, envelope(after=order(status="LOST")), V.SCHEMA_CONTRACT_VIOLATION),
    ("null status", ORDERS_TOPIC, envelope(after=order(status=None)), V.SCHEMA_CONTRACT_VIOLATION),
    ("extra member", ORDERS_TOPIC, envelope(after=order(discount_code="X")), V.SCHEMA_CONTRACT_VIOLATION),
    ("numeric order id", ORDERS_TOPIC, envelope(after=order(order_id=7)), V.SCHEMA_CONTRACT_VIOLATION),
    ("delete without key", ORDERS_TOPIC, envelope(op="d", before={"status": "X"}, after=None), V.SCHEMA_CONTRACT_VIOLATION),
    ("valid order", ORDERS_TOPIC, envelope(), None),
    ("other topic prefix", "erp.public.orders", envelope(), None),
    ("unknown topic, known table", "plant-events", envelope(), None),
    ("payload wrapper", ORDERS_TOPIC, json.dumps({"schema": {}, "payload": json.loads(envelope())}), None),
    ("loose spellings", ORDERS_TOPIC,
     envelope(after=order(quantity="5", total_price="1.5", status="shipped", updated_at=...)), None),
    ("integral float quantity", ORDERS_TOPIC, envelope(after=order(quantity=5.0)), None),
    ("boolean quantity", ORDERS_TOPIC, envelope(after=order(quantity=True)), None),
    ("hex lsn", ORDERS_TOPIC, envelope(lsn="0/16B2D40"), None),
    ("no lsn", ORDERS_TOPIC, envelope(lsn=None), None),
    ("key-only delete", ORDERS_TOPIC, envelope(op="d", before={"order_id": "ORD-1"}, after=None), None),
    ("repeated member", ORDERS_TOPIC, envelope()[:-1] + ', "op": "u"}', None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(c[1], 2, 88 + i, None, c[2], None) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    out = V.classify(df, F.to_timestamp(F.lit("2026-04-01 00:00:00")))
    return {r["offset"] - 88: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_first_failing_check(classified, i):
    assert classified[i]["error_type"] == CASES[i][3]
    assert classified[i]["status"] == (V.ACCEPTED if CASES[i][3] is None else V.QUARANTINED)


def test_event_id_and_positions(classified):
    valid = classified[[c[0] for c in CASES].index("valid order")]
    assert valid["event_id"] == f"{ORDERS_TOPIC}:2:{88 + [c[0] for c in CASES].index('valid order')}"
    assert valid["lsn"] == 24891000
    assert classified[[c[0] for c in CASES].index("hex lsn")]["lsn"] == 23801152
    assert classified[[c[0] for c in CASES].index("no lsn")]["lsn"] == 0


def test_violation_names(classified):
    names = {c[0]: i for i, c in enumerate(CASES)}
    assert classified[names["quantity 0"]]["violations"] == ["quantity"]
    assert classified[names["extra member"]]["violations"] == ["discount_code"]
    assert classified[names["unknown status"]]["violations"] == ["status"]
    assert classified[names["valid order"]]["violations"] == []


def test_normalised_values(classified):
    names = {c[0]: i for i, c in enumerate(CASES)}
    loose = classified[names["loose spellings"]]["_v_orders"]
    assert (loose["quantity"], loose["total_price"], loose["status"]) == (5, 1.5, "SHIPPED")
    assert classified[names["boolean quantity"]]["_v_orders"]["quantity"] == 1
    assert classified[names["key-only delete"]]["key"] == "ORD-1"


def test_quarantine_context(spark, classified):
    from ledgerline.operators.quarantine import quarantine_records

    rows = [(c[1], 2, 88 + i, None, c[2], None) for i, c in enumerate(CASES)]
    df = V.classify(spark.createDataFrame(rows, MESSAGES_SCHEMA))
    q = {r["event_id"]: r for r in quarantine_records(df, F.current_timestamp()).collect()}
    names = {c[0]: i for i, c in enumerate(CASES)}
    mismatch = q[f"{ORDERS_TOPIC}:2:{88 + names['inventory on orders topic']}"]
    assert (mismatch["entity"], mismatch["source_table"], mismatch["operation"]) == ("inventory", "inventory", "c")
    contract = q[f"{ORDERS_TOPIC}:2:{88 + names['quantity 0']}"]
    assert contract["key"] == "ORD-1" and "greater_than" in contract["error_message"]
    extra = q[f"{ORDERS_TOPIC}:2:{88 + names['extra member']}"]
    assert "extra_forbidden" in extra["error_message"]
    decode = q[f"{ORDERS_TOPIC}:2:{88 + names['null value']}"]
    assert decode["raw_payload"] is None and decode["entity"] is None
