"""States compared over time, repaired from a snapshot, and handed on as events. All rows are made up."""

from __future__ import annotations

import json
import random
import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from ledgerline.entities import INVENTORY, ORDERS
from ledgerline.operators import history as H
from ledgerline.operators import state as S
from ledgerline.operators import validation as V
from ledgerline.operators.changelog import CHANGELOG_SCHEMA
from ledgerline.operators.feeds import turned_to
from ledgerline.plans import history_jobs
from ledgerline.sources.lakehouse import Lakehouse, matching_paths
from ledgerline.sources.tables import MESSAGES_SCHEMA, QUARANTINE_SCHEMA
from ledgerline.streaming.ingest import start_feed

DAY_MS = 86_400_000
STOCK = "sku string, warehouse_id string, available_stock long, _lsn long, ts_ms long, _is_deleted boolean, "


def test_daily_totals_equal_a_merge_per_day(spark):
    rng = random.Random(5)
    start = datetime(2026, 1, 1)

    def rows(n, new):
        for i in range(n):
            sku = rng.choice(["hot", "hot", *(f"s{k}" for k in range(9)), None])
            day = rng.choice([3, 4, 5, 9, 20])
            when = start + timedelta(seconds=rng.randrange(5))
            yield (sku, rng.choice(["a", "b", None]), rng.choice([0, 5, 7, None]), rng.randrange(12), day * DAY_MS + rng.randrange(2),
                   rng.random() < 0.2, when, *((0, i) if new else (i,)))

    stored, new = list(rows(150, False)), list(rows(150, True))
    frames = [
        spark.createDataFrame(part, STOCK + order)
        for part, order in ((stored, "ingested_at timestamp, offset long"), (new, "broker_ts timestamp, partition int, offset long"))
    ]
    totals = {"units": F.col("available_stock"), "empty": F.when(F.col("available_stock") == 0, 1)}
    found = H.daily_totals(*frames, INVENTORY, "warehouse_id", totals)

    expected = []
    changes = [(r, source) for source, part in enumerate((stored, new)) for r in part if r[0] is not None]
    for day in sorted({r[4] // DAY_MS for r, _ in changes}):
        current = {}
        for r, source in changes:
            rank = (r[3], r[4], source, r[6:])
            if r[4] // DAY_MS <= day and (r[0] not in current or rank > current[r[0]][0]):
                current[r[0]] = (rank, r)
        live = [r for _, r in current.values() if not r[5]]
        for group in {r[1] for r in live}:
            amounts = [r[2] for r in live if r[1] == group]
            expected.append((date(1970, 1, 1) + timedelta(days=day), group, len(amounts), sum(a or 0 for a in amounts), amounts.count(0)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    none = [f.limit(0) for f in frames]
    assert H.daily_totals(*none, INVENTORY, "warehouse_id", totals).count() == 0


def changelog(spark, changes):
    """A changelog of made-up order changes given as (key, op, position, status, customer)."""
    rows = []
    for i, (key, op, lsn, status, customer) in enumerate(changes):
        image = json.dumps({"order_id": key, "customer_id": customer, "status": status, "quantity": 1, "total_price": 1})
        given = {"key": key, "op": op, "cdc_lsn": lsn, "ts_ms": i, "offset": i, "ingested_at": datetime(2026, 1, 1)}
        rows.append({**given, ("before" if op == "d" else "after"): image})
    return spark.createDataFrame([tuple(r.get(c) for c in CHANGELOG_SCHEMA.names) for r in rows], CHANGELOG_SCHEMA)


def test_differences_between_two_positions(spark):
    changes = [
        ("new", "c", 20, "PENDING", "a"), ("gone", "c", 1, "PENDING", "a"), ("gone", "d", 20, "PENDING", "a"),
        ("moved", "c", 1, "PENDING", "a"), ("moved", "u", 20, "SHIPPED", "b"), ("same", "c", 1, "PENDING", "a"), ("same", "u", 20, "PENDING", "a"),
        ("brief", "c", 15, "PENDING", "a"), ("brief", "d", 16, "PENDING", "a"), ("later", "c", 99, "PENDING", "a"),
    ]
    stored = changelog(spark, changes)
    found = sorted(map(tuple, H.state_differences(stored, ORDERS, 10, 30, "status").collect()))
    assert found == [
        ("gone", "removed", [], "PENDING", None),
        ("moved", "changed", ["customer_id", "status"], "PENDING", "SHIPPED"),
        ("new", "added", [], None, "PENDING"),
    ]
    assert H.state_differences(stored, ORDERS, 30, 30, "status").count() == 0
    swapped = {r[0]: r[1] for r in H.state_differences(stored, ORDERS, 30, 10, "status").collect()}
    assert swapped == {"gone": "added", "moved": "changed", "new": "removed"}


def test_resync_replaces_lost_changes_and_resists_late_ones(spark):
    changes = [
        ("kept", "c", 1, "PENDING", "a"), ("lost", "c", 1, "PENDING", "a"), ("newer", "u", 200, "SHIPPED", "a"),
        ("deleted", "d", 5, "PENDING", "a"), ("back", "d", 5, "PENDING", "a"),
    ]
    clock = F.lit("2026-02-01").cast("timestamp")
    stored = S.state_from_changelog(changelog(spark, changes), ORDERS, clock)
    fresh = [("kept", "c", 1, "SHIPPED", "a"), ("back", "c", 1, "PENDING", "b"), ("unseen", "c", 1, "PENDING", "a"), ("newer", "c", 1, "PENDING", "a")]
    snapshot = S.state_from_changelog(changelog(spark, fresh), ORDERS, clock).select(*ORDERS.member_names)
    synced = S.resync(stored, snapshot, ORDERS, 100, clock)

    def brief(df):
        return {r["order_id"]: (r["customer_id"], r["status"], r["_cdc_op"], r["_lsn"], r["_is_deleted"]) for r in df.collect()}

    expected = {
        "kept": ("a", "SHIPPED", "r", 100, False), "unseen": ("a", "PENDING", "r", 100, False), "back": ("b", "PENDING", "r", 100, False),
        "lost": ("a", "PENDING", "d", 100, True), "deleted": ("a", "PENDING", "d", 100, True), "newer": ("a", "SHIPPED", "u", 200, False),
    }
    assert brief(synced) == expected
    assert brief(S.resync(synced, snapshot, ORDERS, 100, clock)) == expected
    late = S.state_from_changelog(changelog(spark, [("lost", "u", 99, "SHIPPED", "a"), ("kept", "d", 99, "SHIPPED", "a")]), ORDERS, clock)
    assert brief(S.merge_changes(synced, late, ORDERS, clock)) == expected


def confirmation(key, before, after, op="u", time=1):
    image = {"order_id": key, "customer_id": "c", "product_id": "p", "quantity": 2, "total_price": 1, "status": after}
    source = {"connector": "postgresql", "table": "orders", "lsn": 7, "ts_ms": time}
    former = None if before is None else {**image, "status": before}
    return json.dumps({"before": former, "after": image, "source": source, "op": op, "ts_ms": 1_700_000_000_000})


def test_feed_hands_on_each_event_once(spark):
    root = f"{spark.sparkContext.getCheckpointDir()}/feed-{uuid.uuid4().hex[:8]}"

    def deliver(*values):
        """Add a file of records to the input and run the feed, as after a restart."""
        rows = [(*("mfg_cdc.public.orders" if f.name == "topic" else v if f.name == "value" else None for f in MESSAGES_SCHEMA),) for v in values]
        spark.createDataFrame(rows, MESSAGES_SCHEMA).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(MESSAGES_SCHEMA).parquet(f"{root}/in")
        events = turned_to(V.classify(stream), ORDERS, "status", "CONFIRMED", ["order_id"])
        start_feed(events, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        return sorted((r["order_id"], r["committed_ms"]) for r in spark.read.parquet(f"{root}/out").collect())

    first = confirmation("o1", "PENDING", "confirmed")
    assert deliver(first, first, confirmation("o2", "Confirmed", "CONFIRMED"), confirmation("o3", "PENDING", "SHIPPED"), "{") == [("o1", 1)]
    both = [("o1", 1), ("o4", 1)]
    assert deliver(first, confirmation("o4", None, "CONFIRMED", "c")) == both
    assert deliver(first, confirmation("o1", "SHIPPED", "CONFIRMED", time=9)) == [("o1", 1), ("o1", 9), ("o4", 1)]


def test_erasure_leaves_nothing_of_a_customer(spark):
    changes = [("o1", "c", 1, "PENDING", "gone"), ("o1", "u", 2, "PENDING", "other"), ("o2", "c", 3, "PENDING", "other"), ("o3", "d", 4, "PENDING", "gone")]
    stored = changelog(spark, changes).withColumn("_partition_date", F.date_add(F.lit("2026-01-01").cast("date"), (F.col("cdc_lsn") >= 4).cast("int")))
    names = QUARANTINE_SCHEMA.names
    rejects = [{"event_id": "a", "raw_payload": "{broken gone"}, {"event_id": "b", "key": "o1"}, {"event_id": "c", "key": "o2", "raw_payload": None}]
    rejects = [tuple({**r, "quarantined_at": datetime(2026, 1, 1 + i // 2)}.get(c) for c in names) for i, r in enumerate(rejects)]

    lake = Lakehouse(spark, f"{spark.sparkContext.getCheckpointDir()}/erasure-{uuid.uuid4().hex[:8]}")
    assert history_jobs.erase_customer(lake, "gone").count() == 0
    lake.append_changelog("orders", stored, 0)
    lake.append_changelog("orders", stored.where("key = 'o2'"), "again-1")
    lake.write_state("orders", S.state_from_changelog(stored, ORDERS))
    lake.write_quarantine(spark.createDataFrame(rejects, QUARANTINE_SCHEMA), 0)
    untouched = matching_paths(spark, f"{lake.changelog_path('orders')}/_batch=again-1/*/*")

    first, second = date(2026, 1, 1), date(2026, 1, 2)
    found = sorted(map(tuple, history_jobs.erase_customer(lake, "gone").collect()), key=str)
    assert found == [
        ("changelog", first, 4, 2), ("changelog", second, 1, 1), ("quarantine", first, 2, 2), ("quarantine", second, 1, 0), ("state", None, 3, 2),
    ]
    assert [r["key"] for r in lake.changelog("orders").collect()] == ["o2", "o2"]
    assert [r["order_id"] for r in lake.state("orders").collect()] == ["o2"] and len(lake.state_tables("orders")) == 1
    assert [r["event_id"] for r in lake.quarantine().collect()] == ["c"]
    assert matching_paths(spark, f"{lake.changelog_path('orders')}/_batch=again-1/*/*") == untouched
    assert history_jobs.erase_customer(lake, "gone").agg(F.sum("rows_erased")).first()[0] == 0
