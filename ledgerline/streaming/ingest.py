"""Continuous ingestion with Structured Streaming.

The stream reads raw messages from the earliest record and hands every
micro-batch to the same ``ingest_batch`` a bounded replay uses, through
``foreachBatch``. Spark commits a micro-batch to the checkpoint only after
the function returns, that is after the quarantine, changelog and state
writes are durable; a batch that fails is run again under the same name on
restart and replaces its own output. A batch's name holds the id of its
checkpoint, so several streams, one after another, can feed the same lake.

Lateness is unbounded, so no watermark is used: a late change is appended to
the changelog and merged by position, where it wins only if it is newer.
State lives in the state table, not the streaming state store, because
tombstones must never expire.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.entities import ENTITIES, Entity
from ledgerline.operators import validation as V
from ledgerline.plans.pipeline import ingest_batch
from ledgerline.sources.lakehouse import Lakehouse, _fs
from ledgerline.sources.tables import MESSAGES_SCHEMA, spread

# Files per micro-batch, so that a long backlog is not read as one batch.
FILES_PER_BATCH = 1000

MESSAGE_COLUMNS = ["value", "topic", "partition", "offset", "broker_ts"]


def file_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Raw messages from Parquet files landing under ``path``, earliest first.

    The record schema is declared. Delivers value, topic, partition, offset
    and broker time; nothing is decoded, filtered or deduplicated here.
    """
    reader = spark.readStream.schema(MESSAGES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = _fs(spark, path)
    if fs.isFile(p):
        # A file source watches a folder; a single-file table is its folder
        # restricted to that file name.
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def kafka_message_stream(
    spark: SparkSession, bootstrap_servers: str, topic_prefix: str, tables: list[str]
) -> DataFrame:
    """Raw messages from Kafka topics ``<prefix>.public.<table>``, earliest offset first.

    Needs the Spark Kafka connector on the classpath. The value is decoded
    as UTF-8 text; invalid UTF-8 becomes NULL and is rejected by the decode
    check rather than failing the stream.
    """
    topics = ",".join(f"{topic_prefix}.public.{t}" for t in tables)
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.try_validate_utf8(F.col("value").cast("string")).alias("value"),
        "topic",
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("timestamp").alias("broker_ts"),
    )


def start_ingestion(
    lake: Lakehouse,
    stream: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    entities: dict[str, Entity] = ENTITIES,
    hook: Callable[[str, int | str], None] | None = None,
    only_entities: tuple[str, ...] | None = None,
    after_batch: Callable[[int], None] | None = None,
    clock: Column | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start continuous ingestion of ``stream`` into ``lake``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` or ``{"processingTime": "10 seconds"}``).
    ``after_batch`` runs after each batch's writes, for derived tables that
    are refreshed per micro-batch. Stop the query with ``query.stop()``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # Spark gives every new checkpoint an id and keeps it across restarts.
        source = lake.spark.read.json(f"{checkpoint}/metadata").first()["id"]
        ingest_batch(lake, batch, f"{source}-{batch_id}", clock, entities, hook, only_entities)
        if after_batch is not None:
            after_batch(batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def reject_counts_stream(stream: DataFrame) -> DataFrame:
    """Running count of rejected messages by error type and topic.

    A streaming aggregation (complete mode): state holds one row per
    (error type, topic), so it stays small however long the stream runs.
    """
    c = V.classify(spread(stream, stream.sparkSession))
    return (
        c.where(F.col("status") == V.QUARANTINED)
        .groupBy("error_type", "topic")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rejects"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
    )


def start_feed(events: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hand each distinct row of a streamed DataFrame on to the table ``target`` exactly once.

    Rows handed on are remembered without expiry in Spark's state store, on disk and split by the
    row's hash, so a copy is recognised however late it comes. Both the store and the
    table commit per micro-batch: after a failure the batch runs again and replaces what it had written.
    Read ``target`` with Spark, which skips files of unfinished batches.
    """
    conf, name = events.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    # A query keeps the settings that it starts with.
    conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = events.dropDuplicates().writeStream.format("parquet").option("path", target)
        return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    finally:
        conf.set(name, before)
