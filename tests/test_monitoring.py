"""Latency, replication and report operators against brute-force versions.

Timings, slot samples and stock rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators import monitoring as MON
from ledgerline.operators import quarantine as Q
from ledgerline.operators import reports as R
from ledgerline.operators.ranking import exact_percentiles

T0 = dt.datetime(2026, 3, 1)


def test_exact_percentiles_match_numpy(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randrange(1000))) for _ in range(257)] + [("b", 5.0), ("b", 7.0)]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).collect()}
    for g in ("a", "b"):
        vals = [v for k, v in rows if k == g and v is not None]
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert abs(got[g][name] - float(np.percentile(vals, p * 100))) < 1e-9
    assert "c" not in got


def _hex(n):
    return None if n is None else f"{n >> 32:X}/{n & 0xFFFFFFFF:X}"


def _samples(spark):
    confirmed = [None, 16384, 16384, 32768, 32768, 32768, None, 32768, 49152]
    rows = []
    for i, c in enumerate(confirmed):
        rows.append(("s1", T0 + dt.timedelta(minutes=i), "pgoutput", True, _hex(50000 + i * 1000), None, _hex(c)))
    rows.append(rows[3])  # a sample logged twice
    rows.append(("s2", T0, "pgoutput", False, _hex(5), None, None))
    return spark.createDataFrame(
        rows,
        "slot_name string, sampled_at timestamp, plugin string, active boolean, "
        "current_wal_lsn string, restart_lsn string, confirmed_flush_lsn string",
    ), confirmed


def test_replication_progress_and_stalls(spark):
    samples, confirmed = _samples(spark)
    prog = {(r["slot_name"], r["sampled_at"]): r["advanced"] for r in MON.replication_progress(samples).collect()}
    expected = []
    for i, c in enumerate(confirmed):
        prev = confirmed[i - 1] if i else None
        expected.append(i > 0 and prev is not None and c != prev)
    assert [prog[("s1", T0 + dt.timedelta(minutes=i))] for i in range(len(confirmed))] == expected
    stalls = sorted((r["stall_start"], r["samples"], r["confirmed_lsn"]) for r in MON.replication_stall_spans(samples).collect())
    assert stalls == [
        (T0 + dt.timedelta(minutes=1), 2, 16384),
        (T0 + dt.timedelta(minutes=3), 3, 32768),
    ]
    lag = {r["slot_name"]: r for r in MON.replication_lag(samples).collect()}
    assert lag["s1"]["lag_bytes"] == 50000 + 8 * 1000 - 49152
    assert lag["s2"]["lag_bytes"] is None


def test_reports_examples(spark):
    orders = spark.createDataFrame(
        [("A", "CONFIRMED", 10, 1000.0), ("A", "CONFIRMED", 5, 500.0), ("B", "SHIPPED", 2, 250.0)],
        "customer_id string, status string, quantity bigint, total_price double",
    )
    rev = {(r["customer_id"], r["status"]): r for r in R.revenue_summary(orders).collect()}
    assert len(rev) == 2
    assert (rev[("A", "CONFIRMED")]["total_orders"], rev[("A", "CONFIRMED")]["total_revenue_eur"]) == (2, 1500.0)
    assert rev[("A", "CONFIRMED")]["avg_order_value_eur"] == 750.0
    stock = spark.createDataFrame(
        [("s1", 200, 100), ("s2", 2000, 50), ("s3", 500, 401), ("s4", 500, 400)],
        "sku string, available_stock bigint, reserved_stock bigint",
    ).withColumns({"warehouse_id": F.lit("W"), "last_restocked_at": F.lit(None).cast("string")})
    alerts = {r["sku"]: r["stock_status"] for r in R.low_stock_alerts(stock, 500).collect()}
    assert alerts == {"s1": "CRITICAL_REORDER", "s3": "WARNING_HIGH_ALLOCATION"}


def test_change_audit_labels(spark):
    log = spark.createDataFrame(
        [("c", T0), ("u", T0), ("u", T0), ("d", T0), ("r", T0), ("x", T0), (None, T0)],
        "op string, ingested_at timestamp",
    )
    names = {r["operation_type"]: (r["operation_name"], r["event_count"]) for r in R.change_audit(log).collect()}
    assert names == {
        "u": ("UPDATE", 2), "c": ("INSERT", 1), "d": ("DELETE", 1), "r": ("SNAPSHOT_READ", 1),
        "x": ("UNKNOWN", 1), None: ("UNKNOWN", 1),
    }


def test_busiest_keys_top_ten(spark):
    rows = [("orders", f"k{i}") for i in range(15) for _ in range(i + 1)]
    got = MON.busiest_keys(spark.createDataFrame(rows, "entity string, key string")).collect()
    assert [r["key"] for r in sorted(got, key=lambda r: r["rank"])] == [f"k{i}" for i in range(14, 4, -1)]


def test_payload_shapes(spark):
    # Malformed payloads, made up for the test.
    payloads = [
        '{"payload": {"op": "c", "source": {"name": "shop", "lsn": 1}}, "schema": {}}',
        '{"source": {"lsn": 2, "name": "shop"}, "\\u006fp": null}',
        '{"source": {"name": 7}, "source.name": 1}',
        "{}", '{"payload": null}', "[1]", "{broken", None,
    ]
    rows = [("t", p, "E2" if i % 2 else "E1", T0 + dt.timedelta(hours=i)) for i, p in enumerate(payloads)]
    frame = spark.createDataFrame(rows, "topic string, raw_payload string, error_type string, quarantined_at timestamp")
    found = {(r["producer"], None if r["members"] is None else tuple(r["members"])): r for r in Q.payload_shapes(frame).collect()}
    assert {k: r["records"] for k, r in found.items()} == {
        ("shop", ("op", "source", "source.lsn", "source.name")): 2,
        (None, ("source", "source.name")): 1,
        (None, ()): 1,
        (None, None): 4,
    }
    first = found["shop", ("op", "source", "source.lsn", "source.name")]
    assert first["error_types"] == ["E1", "E2"] and first["last_at"] - first["first_at"] == dt.timedelta(hours=1)


def test_open_order_coverage(spark):
    orders = [("a", "PENDING", 5), ("a", "CONFIRMED", None), ("a", "SHIPPED", 90), ("b", "PROCESSING", 4), ("A", "PENDING", 1), (None, "PENDING", 3)]
    stock = [("a", 3), ("b", 10), ("c", 1)]
    rows = R.open_order_coverage(
        spark.createDataFrame(orders, "product_id string, status string, quantity bigint"),
        spark.createDataFrame(stock, "sku string, available_stock bigint"),
    ).collect()
    assert sorted(map(tuple, rows)) == [("A", 1, 1, None, 1), ("a", 2, 5, 3, 2), ("b", 1, 4, 10, 0)]
