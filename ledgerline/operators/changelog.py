"""Changelog (Bronze) records and typed change rows.

``audit_records`` turns accepted messages into changelog rows with images
kept as sent; ``stamp_ingestion`` adds ingestion time and the partition
date. ``change_rows`` flattens accepted messages of one entity into typed
rows, and ``standardize_changes`` does the same for a stored changelog, so
that both feed the same state operators.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.entities import Entity
from ledgerline.functions import json as J
from ledgerline.operators.validation import ACCEPTED, UPSERT_OPS

# Columns of a stored changelog, in order.
CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("source_topic", T.StringType()),
        T.StructField("partition", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("after", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("cdc_lsn", T.LongType()),
        T.StructField("tx_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_partition_date", T.DateType()),
    ]
)
CHANGELOG_COLUMNS = [f.name for f in CHANGELOG_SCHEMA.fields]
AUDIT_COLUMNS = CHANGELOG_COLUMNS[:13]

# What ``audit_records`` reads of classified messages besides ``change_inputs``.
AUDIT_INPUTS = ["topic", "key", "_before", "_before_full", "_after", "_after_full", "_source", "_tx_v", J.kind_column("_tx_v"), "tx_id"]
# Those of them that hold parts of the message itself.
MESSAGE_PARTS = ["_before", "_after", "_source", "_tx_v"]

# A changelog may also keep when and where each record arrived, as one column with
# ``broker_ts``, ``partition`` and ``offset`` as the record had them.
ARRIVAL = "_arrival"

# Columns giving the arrival order of topic records: later broker time, then
# partition, then offset, then value. Nulls sort last.
ARRIVAL_COLUMNS = ("broker_ts", "partition", "offset", "value")


def _image_text(image: Column, full: Column) -> Column:
    """An image as JSON text; NULL when absent, null or empty."""
    return F.when(full, F.to_json(image))


def audit_records(classified: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The changelog record of every accepted message, repeats kept.

    Adds ``entity`` so one pass can feed every entity's changelog. ``extra``
    adds further columns computed from the classified messages.
    """
    acc = classified.where(F.col("status") == ACCEPTED)
    tx_k = F.col(J.kind_column("_tx_v"))
    return acc.select(
        F.col("out_entity").alias("entity"),
        F.col("event_id"),
        F.col("topic").alias("source_topic"),
        F.coalesce(F.col("partition").cast("bigint"), F.lit(0).cast("bigint")).alias("partition"),
        F.coalesce(F.col("offset"), F.lit(0).cast("bigint")).alias("offset"),
        F.col("key"),
        F.col("op"),
        _image_text(F.col("_before"), F.col("_before_full")).alias("before"),
        _image_text(F.col("_after"), F.col("_after_full")).alias("after"),
        F.to_json(F.col("_source")).alias("source"),
        F.when(tx_k == J.OBJECT, F.to_json(F.col("_tx_v"))).alias("transaction"),
        F.col("env_ts_ms").alias("ts_ms"),
        F.col("lsn").alias("cdc_lsn"),
        F.coalesce(F.col("tx_id"), F.lit(0).cast("bigint")).alias("tx_id"),
        *[c.alias(n) for n, c in (extra or {}).items()],
    )


def stamp_ingestion(records: DataFrame, clock: Column) -> DataFrame:
    """Stamp ingestion time, its copy and the UTC partition date; zero-fill numbers.

    ``clock`` is the run's time; every row of one run gets the same value.
    """
    ts = clock.cast("timestamp")
    zero = F.lit(0).cast("bigint")
    return records.withColumns(
        {
            "partition": F.coalesce(F.col("partition"), zero),
            "offset": F.coalesce(F.col("offset"), zero),
            "ts_ms": F.coalesce(F.col("ts_ms"), zero),
            "cdc_lsn": F.coalesce(F.col("cdc_lsn"), zero),
            "tx_id": F.coalesce(F.col("tx_id"), zero),
            "ingested_at": ts,
            "_ingested_at": ts,
            "_partition_date": F.to_date(ts),
        }
    )


def bronze_rows(
    classified: DataFrame, clock: Column, extra: dict[str, Column] | None = None
) -> DataFrame:
    """``entity`` plus the full changelog columns (and ``extra``) for every accepted message."""
    return stamp_ingestion(audit_records(classified, extra), clock).select(
        "entity", *CHANGELOG_COLUMNS, *(extra or {})
    )


def arrival() -> Column:
    """The arrival of a classified message, to be stored with its changelog row."""
    return F.struct(F.col("broker_ts"), F.col("partition").cast("bigint").alias("partition"), F.col("offset"))


def change_rows(classified: DataFrame, entity: Entity, keep_arrival: bool = True) -> DataFrame:
    """Typed change rows for one entity's accepted messages, repeats kept.

    For r/c/u the values are the contract's normalised values; for d each
    member of the delete image is cast where it casts. Adds ``_cdc_op``,
    ``ts_ms`` (the envelope's), ``_lsn`` and ``_is_deleted``; the arrival
    columns are carried for ordering.
    """
    name = entity.name
    acc = classified.where((F.col("status") == ACCEPTED) & (F.col("out_entity") == name))
    deleted = entity.delete_values(f"_m_{name}_")
    checked = F.col(f"_v_{name}")
    values = [
        F.when(F.col("op") == "d", deleted[m]).otherwise(checked[m]).cast(t).alias(m)
        for m, t in entity.value_columns()
    ]
    arrival = [F.col(c) for c in ARRIVAL_COLUMNS] if keep_arrival else []
    return acc.select(
        "event_id",
        *values,
        F.col("op").alias("_cdc_op"),
        F.col("env_ts_ms").alias("ts_ms"),
        F.col("lsn").alias("_lsn"),
        (F.col("op") == "d").alias("_is_deleted"),
        *arrival,
    )


def change_inputs(entities: Iterable[Entity]) -> list[str]:
    """The columns of classified messages that ``change_rows`` reads for these entities, but for the message itself."""
    return [
        "status", "out_entity", "event_id", "op", "env_ts_ms", "lsn", *(c for c in ARRIVAL_COLUMNS if c != "value"),
        *(f"_v_{e.name}" for e in entities), *delete_inputs(entities),
    ]


def delete_inputs(entities: Iterable[Entity]) -> list[str]:
    """Those of ``change_inputs`` that are read for deletes alone."""
    members = [c for e in entities for c in e.member_columns(f"_m_{e.name}_").values()]
    return [*members, *map(J.kind_column, members)]


def standardize_changes(changelog: DataFrame, entity: Entity) -> DataFrame:
    """Standard change rows from a stored changelog, one per row, repeats kept.

    The image is ``after``, or for a delete ``before`` when that is a
    non-empty object. The entity key column is the row's ``key``. ``_cdc_op``
    defaults to ``u``, ``ts_ms`` and ``_lsn`` to 0. ``event_id``, ``offset``,
    ``ingested_at`` and, where the changelog has it, the arrival are carried for ordering.
    """
    order = ["event_id", "offset", "ingested_at", *(c for c in changelog.columns if c == ARRIVAL)]
    before = F.try_parse_json(F.col("before"))
    after = F.try_parse_json(F.col("after"))
    df = changelog.select(
        *order, "key", "op", "ts_ms", "cdc_lsn",
        before.alias("_b"), after.alias("_a"),
    )
    before_full = F.coalesce(F.size(J.as_object(F.col("_b"))) > 0, F.lit(False))
    df = df.withColumn(
        "_img", F.when((F.col("op") == "d") & before_full, F.col("_b")).otherwise(F.col("_a"))
    ).drop("_b", "_a")
    df = entity.typed_values(df, "_img", "op", "_sm_")
    zero = F.lit(0).cast("bigint")
    values = [
        (F.col("key") if m == entity.key else F.col(m)).cast(t).alias(m)
        for m, t in entity.value_columns()
    ]
    return df.select(
        *order,
        *values,
        F.coalesce(F.col("op"), F.lit("u")).alias("_cdc_op"),
        F.coalesce(F.col("ts_ms"), zero).alias("ts_ms"),
        F.coalesce(F.col("cdc_lsn"), zero).alias("_lsn"),
        F.coalesce(F.col("op") == "d", F.lit(False)).alias("_is_deleted"),
    )


def is_upsert(op: Column) -> Column:
    return op.isin(*UPSERT_OPS)
