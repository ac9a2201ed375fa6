"""Current-state rules: ordering matrix, delete lifecycle, batching invariance, replays.

Change rows are built by the tests; statuses outside the contract are used
on purpose, because the merge must not validate business rules.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.entities import ORDERS
from ledgerline.operators import replay as RP
from ledgerline.operators import state as S

CHANGE_SCHEMA = (
    "order_id string, customer_id string, product_id string, quantity bigint, total_price double, "
    "status string, created_at string, updated_at string, _cdc_op string, ts_ms bigint, _lsn bigint, "
    "_is_deleted boolean, broker_ts timestamp, partition int, offset bigint, value string"
)


def change(key, op, lsn, ts, status="S", seq=0):
    return (key, "C", "P", 1, 1.0, status, None, None, op, ts, lsn, op == "d", None, 0, seq, None)


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def state_of(df):
    return {r["order_id"]: r for r in df.collect()}


ORDERING = [
    # stored (lsn, ts), incoming (lsn, ts), applied?
    ((100, 1000), (200, 2000), True),
    ((200, 2000), (100, 1000), False),
    ((100, 1000), (200, 1000), True),
    ((200, 1000), (100, 1000), False),
    ((500, 1000), (400, 5000), False),
    ((100, 5000), (200, 2000), True),
    ((None, 1000), (None, 2000), True),
    ((None, 2000), (None, 1500), False),
]


@pytest.mark.parametrize("stored,incoming,applied", ORDERING)
def test_ordering_matrix(spark, stored, incoming, applied):
    target = S.merge_changes(None, changes(spark, [change("k", "c", *stored, status="OLD")]), ORDERS)
    merged = S.merge_changes(target, changes(spark, [change("k", "u", *incoming, status="NEW", seq=1)]), ORDERS)
    row = state_of(merged)["k"]
    assert row["status"] == ("NEW" if applied else "OLD")
    stats = S.merge_stats(target, changes(spark, [change("k", "u", *incoming, seq=1)]), ORDERS).first()
    assert (stats["updated"], stats["ignored"]) == ((1, 0) if applied else (0, 1))


def test_same_event_twice_keeps_one_row(spark):
    c = changes(spark, [change("k", "c", 100, 1000)])
    merged = S.merge_changes(S.merge_changes(None, c, ORDERS), c, ORDERS)
    assert merged.count() == 1


LIFECYCLE = [
    ("c", 100, "inserted", 1),
    ("u", 200, "updated", 1),
    ("d", 300, "deleted", 0),
    ("u", 250, "ignored", 0),
    ("d", 300, "deleted", 0),
    ("c", 400, "updated", 1),
    ("d", 350, "ignored", 1),
]


def test_delete_lifecycle(spark):
    state = None
    for i, (op, lsn, counted, live) in enumerate(LIFECYCLE):
        batch = changes(spark, [change("k", op, lsn, lsn * 10, seq=i)])
        stats = S.merge_stats(state, batch, ORDERS).first()
        assert stats[counted] == 1, (i, stats)
        state = S.merge_changes(state, batch, ORDERS).checkpoint()
        assert S.active(state).count() == live


def test_delete_of_unknown_key_leaves_tombstone(spark):
    merged = S.merge_changes(None, changes(spark, [change("k", "d", 300, 3000)]), ORDERS)
    row = state_of(merged)["k"]
    assert row["_is_deleted"] is True
    late = S.merge_changes(merged, changes(spark, [change("k", "c", 100, 1000, seq=1)]), ORDERS)
    assert state_of(late)["k"]["_is_deleted"] is True


def _random_changes(seed, keys=6, n=60):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = f"k{rnd.randrange(keys)}"
        op = rnd.choice(["c", "u", "u", "d", "r"])
        lsn = rnd.choice([None, rnd.randrange(1, 40) * 10])
        rows.append(change(k, op, lsn, rnd.randrange(1, 30) * 100, status=f"S{i}", seq=i))
    return rows


def _comparable(df):
    return sorted(
        (r["order_id"], r["status"], r["_is_deleted"], r["_lsn"], r["ts_ms"])
        for r in df.collect()
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_or_batching_gives_same_state(spark, seed):
    rows = _random_changes(seed)
    # Keep (key, lsn, ts) unique so no full tie depends on arrival.
    seen, unique = set(), []
    for r in rows:
        ident = (r[0], r[10] or 0, r[9])
        if ident not in seen:
            seen.add(ident)
            unique.append(r)
    whole = _comparable(S.merge_changes(None, changes(spark, unique), ORDERS))
    shuffled = unique[:] + unique[:5]
    random.Random(seed).shuffle(shuffled)
    state = None
    for start in range(0, len(shuffled), 7):
        state = S.merge_changes(state, changes(spark, shuffled[start:start + 7]), ORDERS).checkpoint()
    assert _comparable(state) == whole


def _fold(rows, drop_orphans):
    """Brute force: apply changes one at a time."""
    stored = {}
    for r in rows:
        key, op, lsn, ts = r[0], r[8], r[10] or 0, r[9]
        cur = stored.get(key)
        if cur is None:
            if op == "d" and drop_orphans:
                continue
            stored[key] = (lsn, ts, r)
        elif (lsn, ts) >= cur[:2]:
            stored[key] = (lsn, ts, r)
    return stored


def test_orphan_delete_parity_matches_one_at_a_time_fold(spark):
    rows = _random_changes(7, keys=8, n=80)
    stored_rows = rows[:30]
    new_rows = rows[30:]
    std = changes(spark, stored_rows).withColumn("ingested_at", F.col("broker_ts")).withColumn(
        "offset", F.col("offset")
    )
    new = changes(spark, new_rows).withColumn(
        "broker_ts", F.timestamp_seconds(F.col("offset"))
    )
    got = state_of(RP.orphan_delete_parity(std, new, ORDERS))
    want = _fold(stored_rows + new_rows, drop_orphans=True)
    assert set(got) == set(want)
    for k, (lsn, ts, r) in want.items():
        assert (got[k]["_lsn"] or 0, got[k]["ts_ms"], got[k]["status"]) == (lsn, ts, r[5])


def test_microbatch_replay_matches_sequential_merges(spark):
    rows = _random_changes(11, keys=5, n=45)
    target_rows = rows[:10]
    new_rows = [r[:12] + (None, 0, r[14], None) for r in rows[10:]]
    target = S.merge_changes(None, changes(spark, target_rows), ORDERS).checkpoint()
    new = changes(spark, new_rows).withColumn("broker_ts", F.timestamp_seconds(F.col("offset")))
    report = {r["batch_no"]: r for r in RP.microbatch_replay(target, new, ORDERS, 10).collect()}
    ordered = sorted(new_rows, key=lambda r: r[14])
    state = target
    for b in range(len(report)):
        batch = changes(spark, ordered[b * 10:(b + 1) * 10]).withColumn(
            "broker_ts", F.timestamp_seconds(F.col("offset"))
        )
        stats = S.merge_stats(state, batch, ORDERS).first()
        state = S.merge_changes(state, batch, ORDERS).checkpoint()
        got = report[b + 1]
        for c in ("inserted", "updated", "deleted", "ignored"):
            assert got[c] == stats[c], (b, c)
        assert got["active_rows"] == S.active(state).count()
        assert got["tombstones"] == state.where("_is_deleted").count()
