"""Streaming jobs over a folder of input tables.

Each job reads ``change_messages`` as a stream from the earliest record,
runs until all available input is processed (``availableNow``), stops,
and returns the table it maintained, read back. The same functions run
continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.entities import ENTITIES, INVENTORY, ORDERS
from ledgerline.operators import reports as R
from ledgerline.operators import validation as V
from ledgerline.operators.feeds import turned_to
from ledgerline.plans import jobs
from ledgerline.plans.pipeline import AFTER_CHANGELOG
from ledgerline.session import configure_session, work_root
from ledgerline.sources import tables as TB
from ledgerline.sources.lakehouse import Lakehouse, path_exists
from ledgerline.streaming.ingest import (
    MESSAGE_COLUMNS,
    file_message_stream,
    reject_counts_stream,
    start_feed,
    start_ingestion,
)

AVAILABLE_NOW = {"availableNow": True}


class InjectedFailure(RuntimeError):
    """Raised on purpose to interrupt a micro-batch between its changelog and state writes."""


def _lake(spark: SparkSession, tables_dir: str, job: str) -> Lakehouse:
    configure_session(spark)
    base = {name: jobs.changelog(spark, tables_dir, ent) for name, ent in ENTITIES.items()}
    return Lakehouse(spark, work_root(spark, job), base)


def _run(spark: SparkSession, tables_dir: str, lake: Lakehouse, **kwargs) -> None:
    stream = file_message_stream(spark, TB.table_path(tables_dir, "change_messages"))
    query = start_ingestion(lake, stream, f"{lake.root}/_checkpoint", AVAILABLE_NOW, clock=jobs.clock(), **kwargs)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records read as a stream from the earliest offset, delivered unchanged."""
    configure_session(spark)
    root = work_root(spark, "stream_source")
    stream = file_message_stream(spark, TB.table_path(tables_dir, "change_messages"))
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .option("path", f"{root}/records")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return spark.read.parquet(f"{root}/records").select(*MESSAGE_COLUMNS)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous ingestion into changelogs, quarantine and state; the final orders state."""
    lake = _lake(spark, tables_dir, "stream_ingest")
    _run(spark, tables_dir, lake)
    return lake.state(ORDERS.name)


def stream_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion that fails once between changelog and state writes, then restarts from
    its checkpoint; the final orders state."""
    lake = _lake(spark, tables_dir, "stream_recovery")
    failed: list[int | str] = []

    def fail_once(point: str, batch_id: int | str) -> None:
        if point == AFTER_CHANGELOG and not failed:
            failed.append(batch_id)
            raise InjectedFailure(f"interrupted batch {batch_id} after its changelog write")

    try:
        _run(spark, tables_dir, lake, hook=fail_once)
    except Exception as exc:
        if not failed or "InjectedFailure" not in str(exc) and "interrupted batch" not in str(exc):
            raise
    _run(spark, tables_dir, lake)
    return lake.state(ORDERS.name)


def stream_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming inventory state; late, redelivered and stale changes never overwrite newer ones."""
    lake = _lake(spark, tables_dir, "stream_late_changes")
    _run(spark, tables_dir, lake, only_entities=(INVENTORY.name,))
    return lake.state(INVENTORY.name)


def _refreshing(spark: SparkSession, tables_dir: str, job: str, entity: str, report) -> DataFrame:
    lake = _lake(spark, tables_dir, job)
    out = f"{lake.root}/report"

    def refresh(batch_id: int) -> None:
        report(lake.state(entity, include_deleted=False)).write.mode("overwrite").parquet(out)

    _run(spark, tables_dir, lake, only_entities=(entity,), after_batch=refresh)
    if not path_exists(spark, out):  # the stream had no batch
        return report(lake.state(entity, include_deleted=False))
    return spark.read.parquet(out)


def stream_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue summary refreshed after every micro-batch of streamed order changes."""
    df = _refreshing(spark, tables_dir, "stream_revenue_summary", ORDERS.name, R.revenue_summary)
    return df.orderBy(F.desc_nulls_last("total_revenue_eur"), F.asc_nulls_last("customer_id"), F.asc_nulls_last("status"))


def stream_low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-stock alerts refreshed after every micro-batch of streamed inventory changes."""
    df = _refreshing(spark, tables_dir, "stream_low_stock", INVENTORY.name, R.low_stock_alerts)
    return df.orderBy(F.asc_nulls_last("net_free_stock"), F.asc_nulls_last("sku"))


def stream_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of rejected topic records by error type and topic."""
    configure_session(spark)
    root = work_root(spark, "stream_reject_counts")
    stream = file_message_stream(spark, TB.table_path(tables_dir, "change_messages"))
    counts = reject_counts_stream(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/counts")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return spark.read.schema(
        "error_type string, topic string, rejects bigint, last_broker_ts timestamp"
    ).parquet(f"{root}/counts")


def order_confirmation_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order confirmation, handed on to fulfilment exactly once while changes stream in."""
    configure_session(spark)
    root = work_root(spark, "order_confirmation_feed")
    stream = file_message_stream(spark, TB.table_path(tables_dir, "change_messages"))
    order = ["order_id", "customer_id", "product_id", "quantity"]
    confirmed = turned_to(V.classify(TB.spread(stream, spark), jobs.clock()), ORDERS, "status", "CONFIRMED", order)
    query = start_feed(confirmed, f"{root}/confirmations", f"{root}/_checkpoint", AVAILABLE_NOW)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return spark.read.schema(confirmed.schema).parquet(f"{root}/confirmations")
