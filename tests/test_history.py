"""Row histories and the ordered scans below them, against plain Python. All rows are made up."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.entities import ORDERS
from ledgerline.operators import history as H
from ledgerline.operators.changelog import CHANGELOG_SCHEMA
from ledgerline.operators.ranking import with_neighbours, with_running_max
from ledgerline.plans import history_jobs, jobs

MEMBERS = ORDERS.member_names
COMPARED = MEMBERS[1:]
CHANGE = "order_id string, customer_id string, status string, _lsn long, ts_ms long, _cdc_op string, _is_deleted boolean, "


def made_up_changes(rng, n, new):
    start = datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randrange(15)}"
        op = rng.choice("cuud")
        lsn = 0 if key == "k3" else rng.choice([0, *range(1, 40)])
        when = start + timedelta(seconds=i)
        rows.append((key, rng.choice(["a", "b", None]), rng.choice(["PENDING", "SHIPPED", None]), lsn, rng.randrange(3),
                     op, op == "d", when, *((0, i) if new else (i,))))
    return rows


def typed(spark, rows, new):
    order = "broker_ts timestamp, partition int, offset long" if new else "ingested_at timestamp, offset long"
    df = spark.createDataFrame(rows, CHANGE + order)
    missing = [f for f in ORDERS.state_schema() if f.name in MEMBERS and f.name not in df.columns]
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})


def expected_versions(stored, new):
    winners = {}
    for source, rows in enumerate((stored, new)):
        for r in rows:
            key, lsn = r[0], r[3]
            rank = (r[4], source, r[7:])
            if (key, lsn) not in winners or rank > winners[key, lsn][0]:
                winners[key, lsn] = (rank, r)
    out = []
    for key in {k for k, _ in winners}:
        places = sorted(lsn for k, lsn in winners if k == key)
        places = [p for p in places if p > 0] or places
        for i, lsn in enumerate(places):
            row = winners[key, lsn][1]
            before = winners[key, places[i - 1]][1] if i else None
            changed = [name for name, at in (("customer_id", 1), ("status", 2)) if before and before[at] != row[at]]
            out.append((*row[:3], lsn, places[i + 1] if i + 1 < len(places) else None, i + 1 == len(places), row[6], changed))
    return sorted(out, key=str)


def test_versions_equal_plain_python(spark):
    rng = random.Random(11)
    stored, new = made_up_changes(rng, 150, False), made_up_changes(rng, 150, True)
    rows = H.versions(typed(spark, stored, False), typed(spark, new, True), ORDERS).select(
        "order_id", "customer_id", "status", "valid_from_lsn", "valid_to_lsn", "is_current", "_is_deleted", "changed_columns"
    )
    assert sorted(map(tuple, rows.collect()), key=str) == expected_versions(stored, new)


def test_stage_times(spark):
    hour = 3_600_000
    rows = [
        ("A", "PENDING", 0, 1, False), ("A", "PENDING", 5 * hour, 2, False), ("A", "SHIPPED", 2 * hour, 3, False),
        ("A", None, 3 * hour, 4, False), ("A", None, 3 * hour, 5, True), ("B", "PENDING", hour, 1, False),
        ("B", "SHIPPED", 5 * hour, 9, False), ("C", "PENDING", 0, 1, False),
    ]
    history = spark.createDataFrame(rows, "order_id string, status string, ts_ms long, valid_from_lsn long, _is_deleted boolean")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in H.stage_times(history, "order_id", "status").collect()}
    assert found == {
        ("PENDING", "SHIPPED"): (2, 2, 3.0, 3.8), ("SHIPPED", None): (1, 1, 1.0, 1.0), (None, "DELETED"): (1, 1, 0.0, 0.0),
    }


def change(key, op, lsn, before=None, after=None):
    row = dict.fromkeys(CHANGELOG_SCHEMA.names) | {"key": key, "op": op, "cdc_lsn": lsn}
    return row | {"before": before and json.dumps(before), "after": after and json.dumps(after)}


def test_unrecorded_states(spark):
    def image(status="PENDING", quantity=1, **more):
        members = {"customer_id": "c", "product_id": None, "quantity": quantity, "total_price": 2.5, "status": status} | more
        return {k: v for k, v in members.items() if v != "absent"}

    rows = [
        # Recorded elsewhere in the log, and in another case.
        change("ok", "c", 5, after=image()), change("ok", "d", 9, before=image("pending")),
        # Never recorded; shown twice.
        change("lost", "c", 1, after=image()), change("lost", "u", 7, image(quantity=3), image("SHIPPED")),
        change("lost", "d", 0, before=image(quantity=3)), change("lost", "d", 8, before=image("CANCELLED")),
        # An after image without status fits any status, a null one only null.
        change("any", "c", 1, after=image("absent")), change("any", "d", 2, before=image("SHIPPED")),
        change("null", "c", 1, after=image(None)), change("null", "d", 0, before=image("SHIPPED")),
        # Skipped: a member is missing, or there is no object.
        change("part", "d", 2, before=image(customer_id="absent")), change("none", "d", 2), change("none", "u", 2, after=image()),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in CHANGELOG_SCHEMA.names) for r in rows * 2], CHANGELOG_SCHEMA)
    found = H.unrecorded_states(df, ORDERS, history_jobs.ORDER_STATE, "status").collect()
    assert {tuple(r) for r in found} == {("lost", 2, 7), ("null", 1, None)}


def test_ordered_scans_cross_blocks(spark):
    rng = random.Random(5)
    rows = [("hot" if i % 3 else f"k{rng.randrange(9)}", i, rng.randrange(1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, i int, v int").repartition(5)
    last, most, expected = {}, {}, {}
    for k, i, v in rows:
        expected[i] = [last.get(k), most.get(k)]
        last[k], most[k] = v, max(v, most.get(k, v))
    after = {}
    for k, i, _ in reversed(rows):
        expected[i].append(after.get(k))
        after[k] = i
    # Small blocks: every partition of the sort is kept.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_running_max(df, ["k"], ["i"], "v", "most").select("i", "most").collect()
        near = with_neighbours(df, ["k"], ["i"], ["v"], ["i"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r["i"]: r["most"] for r in found} == {i: e[1] for i, e in expected.items()}
    assert {r["i"]: [r["prev_v"], r["next_i"]] for r in near} == {i: [e[0], e[2]] for i, e in expected.items()}
    assert all(r["_is_first"] == (r["prev_v"] is None) and r["_is_last"] == (r["next_i"] is None) for r in near)


def test_daily_merges_end_in_the_merged_state(spark, small_dir):
    rows = history_jobs.daily_state_upkeep(spark, small_dir).collect()
    found = {(r["entity"], r["key"], r["_cdc_op"], r["_lsn"], r["_is_deleted"]) for r in rows}
    expected = set()
    for entity, upsert in (("orders", jobs.ordered_upsert), ("inventory", jobs.inventory_upsert)):
        expected |= {(entity, r[0], r["_cdc_op"], r["_lsn"], r["_is_deleted"]) for r in upsert(spark, small_dir).collect()}
    assert found == expected and len(rows) == len(found)
    days = {str(r["last_merged_on"]) for r in rows}
    assert "None" in days and len(days) > 2
