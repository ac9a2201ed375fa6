"""Quarantine records and reports over stored rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.entities import ENTITIES
from ledgerline.functions import json as J
from ledgerline.operators import validation as V

QUARANTINE_COLUMNS = [
    "event_id", "raw_payload", "error_type", "error_message", "topic", "partition", "offset",
    "key", "entity", "operation", "source_table", "stack_trace", "quarantined_at",
]

# What ``quarantine_records`` reads of classified messages besides the inputs of changelog records and changes.
REJECT_INPUTS = ["error_type", "entity", "topic_entity", "source_entity", "source_ok", "lsn_ok", "violations", "_problems"]


def quarantine_records(classified: DataFrame, clock: Column) -> DataFrame:
    """One quarantine row per rejected message, repeats kept.

    Context fields are filled by error type: a topic/source conflict names
    the source entity and operation; an unknown entity names the operation;
    an empty image and a contract violation name entity, operation and
    source table ('unknown' when the source block names none), and a
    contract violation also the key.
    """
    rej = V.error_detail(classified.where(F.col("status") == V.QUARANTINED))
    et = F.col("error_type")
    src_table = F.coalesce(F.col("source_entity"), F.lit("unknown"))
    late = et.isin(V.EMPTY_RECORD_DATA, V.SCHEMA_CONTRACT_VIOLATION)
    return rej.select(
        "event_id",
        F.col("value").alias("raw_payload"),
        "error_type",
        "error_message",
        "topic",
        F.coalesce(F.col("partition").cast("bigint"), F.lit(0).cast("bigint")).alias("partition"),
        F.coalesce(F.col("offset"), F.lit(0).cast("bigint")).alias("offset"),
        F.when(et == V.SCHEMA_CONTRACT_VIOLATION, F.col("key")).alias("key"),
        F.when(et == V.TOPIC_SOURCE_MISMATCH, F.col("source_entity"))
        .when(late, F.col("entity"))
        .alias("entity"),
        F.when(et.isin(V.TOPIC_SOURCE_MISMATCH, V.UNKNOWN_ENTITY_TYPE) | late, F.col("op")).alias(
            "operation"
        ),
        F.when(et == V.TOPIC_SOURCE_MISMATCH, F.col("source_entity"))
        .when(late, src_table)
        .alias("source_table"),
        "stack_trace",
        clock.cast("timestamp").alias("quarantined_at"),
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Stored rejects by error type and topic: rows, distinct events, first and last time."""
    return (
        quarantine.groupBy("error_type", "topic")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            F.count_distinct("event_id").cast("bigint").alias("distinct_events"),
            F.min("quarantined_at").alias("first_at"),
            F.max("quarantined_at").alias("last_at"),
        )
        .orderBy(F.desc("messages"), F.asc_nulls_last("error_type"), F.asc_nulls_last("topic"))
    )


def quarantine_by_day(quarantine: DataFrame) -> DataFrame:
    """Rejects per UTC day and error type, with the number of distinct entities."""
    return quarantine.groupBy(
        F.to_date("quarantined_at").alias("quarantine_date"), "error_type"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("rejects"),
        F.count_distinct("entity").cast("bigint").alias("entities"),
    )


def contract_violation_summary(classified: DataFrame) -> DataFrame:
    """Contract violations per entity and member among rejected messages."""
    rej = classified.where(F.col("error_type") == V.SCHEMA_CONTRACT_VIOLATION)
    key_member = F.lit(None).cast("string")
    for name, ent in ENTITIES.items():
        key_member = F.when(F.col("entity") == name, F.lit(ent.key)).otherwise(key_member)
    members = F.when(F.col("op") == "d", F.array(key_member)).otherwise(F.col("violations"))
    return (
        rej.select(F.col("entity"), F.explode(members).alias("member"))
        .groupBy("entity", "member")
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    )


def revalidate(quarantine: DataFrame, clock: Column) -> DataFrame:
    """Run stored rejects through the current checks again; nothing is written."""
    as_messages = quarantine.select(
        F.col("event_id").alias("_stored_event_id"),
        F.col("error_type").alias("old_error_type"),
        "topic",
        F.col("partition").cast("int").alias("partition"),
        "offset",
        F.col("raw_payload").alias("value"),
    )
    c = V.classify(as_messages, clock)
    return c.select(
        F.col("_stored_event_id").alias("event_id"),
        "old_error_type",
        F.col("status").alias("new_status"),
        F.col("error_type").alias("new_error_type"),
        (~F.col("error_type").eqNullSafe(F.col("old_error_type"))).alias("changed"),
    )


def payload_shapes(quarantine: DataFrame) -> DataFrame:
    """Stored rejects by the member names of their change event, per topic and producer.

    A producer that changed its format shows up as a new shape. ``members``
    holds the event's member names and, one level down, ``member.inner``; it is
    null where the payload is no strict JSON document or its event no object.
    """
    _, document = J.strict_parse(F.col("raw_payload"))
    rows = quarantine.select("topic", "error_type", "quarantined_at", document.alias("_doc"))
    rows = rows.withColumn("_payload", J.member(F.col("_doc"), "payload"))
    rows = rows.withColumn("_body", F.when(F.col("_payload").isNotNull(), F.col("_payload")).otherwise(F.col("_doc")))
    body = J.as_object(F.col("_body"))
    none = F.array().cast("array<string>")

    def inner_names(entry: Column) -> Column:
        names = F.coalesce(J.object_keys(entry["value"]), none)
        return F.transform(names, lambda name: F.concat(entry["key"], F.lit("."), name))

    inner = F.flatten(F.transform(F.map_entries(body), inner_names))
    members = F.array_sort(F.array_distinct(F.concat(F.map_keys(body), inner)))
    rows = J.with_members(J.with_members(rows, "_body", {"source": "_source"}), "_source", {"name": "_producer"})
    return (
        rows.select("topic", F.expr(J.as_string("_producer")).alias("producer"), members.alias("members"), "error_type", "quarantined_at")
        .groupBy("topic", "producer", "members")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.array_sort(F.collect_set("error_type")).alias("error_types"),
            F.min("quarantined_at").alias("first_at"),
            F.max("quarantined_at").alias("last_at"),
        )
    )
