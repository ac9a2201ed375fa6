"""Reading input tables with their declared schemas.

A table folder holds one Parquet dataset per table, ``<name>.parquet``.
Schemas are declared, never inferred, so a job fails fast on a changed
producer instead of silently reading different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.operators.changelog import CHANGELOG_SCHEMA
from ledgerline.session import configure_session

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("raw_payload", T.StringType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("stack_trace", T.StringType()),
        T.StructField("quarantined_at", T.TimestampType()),
    ]
)

SLOT_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("slot_name", T.StringType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("plugin", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("current_wal_lsn", T.StringType()),
        T.StructField("restart_lsn", T.StringType()),
        T.StructField("confirmed_flush_lsn", T.StringType()),
    ]
)

EVENT_TIMINGS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_size", T.IntegerType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "change_messages": MESSAGES_SCHEMA,
    "order_changes": CHANGELOG_SCHEMA,
    "stock_changes": CHANGELOG_SCHEMA,
    "quarantine_log": QUARANTINE_SCHEMA,
    "slot_samples": SLOT_SAMPLES_SCHEMA,
    "event_timings": EVENT_TIMINGS_SCHEMA,
}

# Tasks per core for validation, so that a slow core takes fewer of them.
TASKS_PER_CORE = 2

# Changelog table of each entity.
CHANGELOG_TABLES = {"orders": "order_changes", "inventory": "stock_changes"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when it has one."""
    configure_session(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "change_messages")


def changelog_table(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANGELOG_TABLES[entity])


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Deal messages out evenly over all cores before CPU-heavy row work.

    Validation costs far more per row than reading and moving it. How many splits an input
    has says little about its rows: a Parquet file's rows go to as many tasks as it has row
    groups, and all other splits are empty.
    """
    return df.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
