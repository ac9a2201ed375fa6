"""Changelog, quarantine and state storage; streaming equals batch, also after a failure."""

from __future__ import annotations

import json
import random
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.entities import ORDERS
from ledgerline.operators import changelog as CL
from ledgerline.operators.state import active, state_from_changelog
from ledgerline.plans import history_jobs, jobs, streaming_jobs
from ledgerline.plans.pipeline import ingest_batch
from ledgerline.sources import lakehouse
from ledgerline.sources.lakehouse import Lakehouse, clock_literal, matching_paths, read_state_files
from ledgerline.sources.tables import MESSAGES_SCHEMA, spread
from ledgerline.streaming.ingest import file_message_stream, start_ingestion


def _root(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/tests-{uuid.uuid4().hex[:8]}"


def _state_rows(df):
    cols = [c for c in df.columns if c != "_last_synced_at"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_missing_tables_read_empty(spark):
    lake = Lakehouse(spark, _root(spark))
    assert lake.changelog("orders").count() == 0
    assert lake.changelog("orders").columns == CL.CHANGELOG_COLUMNS
    assert lake.state("orders").count() == 0
    assert lake.state("orders").schema == ORDERS.state_schema()
    assert lake.quarantine().count() == 0
    assert read_state_files(spark, lake.root, ORDERS).count() == 0


def test_rerun_batch_replaces_its_own_changelog_rows(spark, small_dir):
    lake = Lakehouse(spark, _root(spark))
    rows = CL.bronze_rows(jobs.classified(spark, small_dir), jobs.clock())
    orders = rows.where(F.col("entity") == "orders").drop("entity").cache()
    lake.append_changelog("orders", orders, 0)
    lake.append_changelog("orders", orders, 0)
    assert lake.changelog("orders").count() == orders.count()
    lake.append_changelog("orders", orders, 1)
    assert lake.changelog("orders").count() == 2 * orders.count()


def test_changelog_widens_with_new_column(spark, small_dir):
    df = jobs.bronze_evolution(spark, small_dir)
    base = spark.read.parquet(f"{small_dir}/order_changes.parquet").count()
    assert df.columns[-1] == "connector_version"
    assert df.where(F.col("connector_version").isNull()).count() >= base


def test_state_fallback_to_plain_parquet(spark, small_dir):
    root = _root(spark)
    state = jobs.initial_state(spark, small_dir, ORDERS)
    state.write.parquet(f"{root}/loose/part-a.parquet")
    got = read_state_files(spark, root, ORDERS)
    assert got.count() == active(state).count()
    state.write.parquet(f"{root}/named/orders.parquet")
    assert read_state_files(spark, f"{root}/named", ORDERS, include_deleted=True).count() == state.count()


def test_quarantine_round_trip_keeps_nulls(spark, small_dir):
    from ledgerline.operators.quarantine import quarantine_records

    lake = Lakehouse(spark, _root(spark))
    records = quarantine_records(jobs.classified(spark, small_dir), jobs.clock()).cache()
    lake.write_quarantine(records, 0)
    stored = lake.quarantine()
    assert stored.count() == records.count() > 0
    text = spark.read.option("recursiveFileLookup", "true").text(lake.quarantine_path)
    assert text.where(F.col("value").contains('"stack_trace":null') | F.col("value").contains('"key":null')).count() > 0
    assert sorted(r["event_id"] for r in stored.collect()) == sorted(r["event_id"] for r in records.collect())


@pytest.fixture(scope="module")
def batch_orders(spark, small_dir):
    return _state_rows(jobs.merged_state(spark, small_dir, ORDERS))


def test_stream_equals_batch(spark, small_dir, batch_orders):
    assert _state_rows(streaming_jobs.stream_ingest(spark, small_dir)) == batch_orders


def test_stream_recovers_after_failure(spark, small_dir, batch_orders):
    assert _state_rows(streaming_jobs.stream_recovery(spark, small_dir)) == batch_orders


def test_batch_ingest_outcomes_cover_input(spark, small_dir):
    out = jobs.batch_ingest(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/change_messages.parquet").count()
    counts = {r["status"]: r["count"] for r in out.groupBy("status").count().collect()}
    assert sum(counts.values()) == total


def _order_message(key: str, lsn: int, offset: int) -> tuple:
    """A made-up order change for the tests."""
    after = {"order_id": key, "customer_id": "c1", "product_id": "p1", "quantity": 1, "total_price": 9.5,
             "status": "PENDING", "created_at": "2026-01-01T00:00:00Z", "updated_at": "2026-01-01T00:00:00Z"}
    source = {"version": "1", "connector": "postgresql", "name": "shop", "ts_ms": 1, "db": "shop",
              "schema": "public", "table": "orders", "txId": 1, "lsn": lsn}
    body = {"before": None, "after": after, "source": source, "op": "c", "ts_ms": 1_767_225_600_000}
    return "shop.public.orders", 0, offset, key, json.dumps(body), datetime(2026, 1, 1)


def _messages(spark, *rows):
    return spark.createDataFrame(list(rows), MESSAGES_SCHEMA)


def _keys(df):
    return sorted(r["order_id"] for r in df.select("order_id").collect())


def test_retry_after_midnight_replaces_the_first_attempt(spark):
    lake = Lakehouse(spark, _root(spark))
    batch = _messages(spark, _order_message("A", 10, 0), ("shop.public.orders", 0, 1, None, "not json", None))
    for clock in ("2026-03-01 23:59:59", "2026-03-02 00:00:01"):
        counts = ingest_batch(lake, batch, 0, clock_literal(clock))
    assert (counts["bronze_appended"], counts["quarantined_errors"]) == (1, 1)
    stored = lake.changelog("orders").select(F.col("ingested_at").cast("string")).collect()
    assert len(stored) == 1 and stored[0][0].startswith("2026-03-01")
    assert lake.quarantine().count() == 1
    assert _keys(lake.state("orders")) == ["A"]


def test_second_stream_on_a_lake_adds_to_it(spark):
    lake = Lakehouse(spark, _root(spark))
    for n, keys in enumerate((["A", "B"], ["C"])):
        folder = f"{lake.root}/in{n}"
        _messages(spark, *[_order_message(k, 10 + i, i) for i, k in enumerate(keys)]).write.parquet(folder)
        start_ingestion(lake, file_message_stream(spark, folder), f"{lake.root}/checkpoint{n}").awaitTermination()
    assert lake.changelog("orders").count() == 3
    assert _keys(lake.state("orders")) == ["A", "B", "C"]


def test_a_batch_writes_only_its_own_winners(spark):
    lake = Lakehouse(spark, _root(spark))
    keys = [f"k{i:02d}" for i in range(40)]
    ingest_batch(lake, _messages(spark, *[_order_message(k, 10, i) for i, k in enumerate(keys)]), 0)
    [whole] = lake.state_tables("orders")
    ingest_batch(lake, _messages(spark, *[_order_message("k07", 10 + i, 100 + i) for i in range(5)]), 1)
    first, added = lake.state_tables("orders")
    assert first == whole and spark.read.parquet(added.path).count() == 1
    assert _keys(lake.state("orders")) == keys
    assert lake.state("orders").where("order_id = 'k07'").first()["_lsn"] == 14
    assert matching_paths(spark, f"{lake.root}/work/*") == []


def test_many_small_merges_equal_one(spark, monkeypatch):
    monkeypatch.setattr(lakehouse, "MOST_TABLES", 3)
    rng = random.Random(8)
    lake = Lakehouse(spark, _root(spark))
    changes = []
    for merge in range(14):
        rows = [(f"k{rng.randrange(12)}", rng.choice("cud"), rng.randrange(6), f"{merge}-{i}") for i in range(4)]
        batch = spark.createDataFrame(rows, "order_id string, _cdc_op string, _lsn long, customer_id string")
        missing = [f for f in ORDERS.state_schema() if f.name not in batch.columns]
        batch = batch.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
        batch = batch.withColumn("offset", F.split_part("customer_id", F.lit("-"), F.lit(2)).cast("long"))
        lake.merge_state("orders", batch)
        changes += [(lsn, merge, int(source.split("-")[1]), key, op, source) for key, op, lsn, source in rows]
        assert len(lake.state_tables("orders")) <= 3
    expected = {key: (op, lsn, source) for lsn, _, _, key, op, source in sorted(changes)}
    stored = {r["order_id"]: (r["_cdc_op"], r["_lsn"], r["customer_id"]) for r in lake.state("orders").collect()}
    assert stored == expected
    # Replaced tables are gone once asked for; those of other writers stay.
    lake.remove_replaced("orders")
    folders = matching_paths(spark, f"{lake.state_path('orders')}/*")
    assert len(folders) == len(lake.state_tables("orders"))
    other = Lakehouse(spark, lake.root)
    other.write_state("orders", other.state("orders"))
    other.remove_replaced("orders")
    assert len(matching_paths(spark, f"{lake.state_path('orders')}/*")) == len(folders) + 1


def test_rebuilt_state_keeps_the_later_arrival(spark):
    """Two changes at one position and time; the one that arrived later has the smaller offset."""
    lake = Lakehouse(spark, _root(spark))
    early, late = _order_message("A", 10, 7), _order_message("A", 10, 3)
    early = (*early[:4], early[4].replace("PENDING", "SHIPPED"), datetime(2026, 1, 1))
    late = (*late[:4], late[4].replace("PENDING", "DELIVERED"), datetime(2026, 1, 2))
    ingest_batch(lake, _messages(spark, late, early), 0)
    merged = lake.state("orders").first()
    rebuilt = state_from_changelog(lake.changelog("orders", with_arrival=True), ORDERS).first()
    assert merged["status"] == rebuilt["status"] == "DELIVERED"
    assert lake.changelog("orders").columns == CL.CHANGELOG_COLUMNS


def test_a_written_state_replaces_all_earlier_merges(spark):
    lake = Lakehouse(spark, _root(spark))
    ingest_batch(lake, _messages(spark, *[_order_message(k, 10, i) for i, k in enumerate("ABCD")]), 0)
    lake.write_state("orders", lake.state("orders").where("order_id = 'B'"))
    assert _keys(lake.state("orders")) == ["B"]
    lake.write_state("orders", lake.state("orders").where("false"))
    assert lake.has_state("orders") and lake.state("orders").count() == 0


class _Saved(Exception):
    """Ends a job once it has handed over the rows to be saved."""


def _saved_rows(monkeypatch, job):
    """The rows that a job saves between its steps."""

    def stop(lake, rows, *folders):
        raise _Saved(rows)

    monkeypatch.setattr(Lakehouse, "saved", stop)
    with pytest.raises(_Saved) as saved:
        job()
    return saved.value.args[0]


def test_a_batch_saves_only_what_it_writes_later(spark, monkeypatch):
    good = _order_message("A", 10, 1)
    # Made up for the test: a text that is no JSON.
    broken = (*good[:2], 2, "B", "{", good[5])
    messages = _messages(spark, good, broken)
    rows = _saved_rows(monkeypatch, lambda: ingest_batch(Lakehouse(spark, _root(spark)), messages, 0))
    assert not {"_doc", "_body", "_image", "msg_key"} & set(rows.columns)
    assert {r["status"]: r["value"] for r in rows.select("status", "value").collect()} == {"accepted": None, "quarantined": "{"}


def test_daily_merges_save_only_typed_changes(spark, small_dir, monkeypatch):
    rows = _saved_rows(monkeypatch, lambda: history_jobs.daily_state_upkeep(spark, small_dir))
    assert not {"_doc", "_body", "_before", "_after", "_source"} & set(rows.columns)
    assert rows.where("value IS NOT NULL OR status <> 'accepted'").isEmpty()


def test_a_batch_from_one_file_is_validated_by_all_cores(spark, monkeypatch):
    messages = _messages(spark, *[_order_message(f"k{i}", 10, i) for i in range(40)]).coalesce(1)
    rows = _saved_rows(monkeypatch, lambda: ingest_batch(Lakehouse(spark, _root(spark)), messages, 0))
    tasks = rows.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) >= spark.sparkContext.defaultParallelism


def test_rows_are_dealt_out_evenly_though_one_of_many_splits_holds_them_all(spark):
    splits = 3 * spark.sparkContext.defaultParallelism
    rows = spark.range(splits * 100, numPartitions=splits).where("id < 100")
    sizes = [r["count"] for r in spread(rows, spark).groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 100 and max(sizes) < 50


def test_a_batch_saves_parts_of_a_message_only_where_they_are_written(spark, monkeypatch):
    messages = _messages(spark, _order_message("A", 10, 1))

    def saved(*only):
        lake = Lakehouse(spark, _root(spark))
        return _saved_rows(monkeypatch, lambda: ingest_batch(lake, messages, 0, only_entities=only)).first()

    orders, inventory = saved("orders"), saved("inventory")
    assert orders["_after"] is not None and orders["_m_orders_status"] is None
    assert inventory["status"] == "accepted" and inventory["_after"] is None and inventory["_source"] is None
