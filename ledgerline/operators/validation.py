"""The validation cascade over raw change messages.

Every message goes through the same ordered checks; the first failure names
its error type and a rejected message reaches neither changelog nor state:

1. decode        -- value is exactly one JSON document   (JSON_DECODE_ERROR)
2. unwrap        -- ``payload`` member or the document is an object
                                                          (INVALID_PAYLOAD_STRUCTURE)
3. envelope      -- members, op, ts_ms, source block, images, log position
                                                          (ENVELOPE_VALIDATION_ERROR)
4. routing       -- source table vs topic                 (TOPIC_SOURCE_MISMATCH,
                                                           UNKNOWN_ENTITY_TYPE)
5. row image     -- the image the op carries             (EMPTY_RECORD_DATA)
6. contract      -- entity rules for r/c/u, key for d    (SCHEMA_CONTRACT_VIOLATION)

``classify`` adds the columns of all stages, or of the first ones: no shuffle, no UDF,
and each message is parsed once into a VARIANT. The per-stage views
(``decode_stage``, ``unwrap_stage``, ...) select from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.entities import ENTITIES, Entity
from ledgerline.functions import json as J
from ledgerline.functions.positions import position

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, msg_key string, value string, broker_ts timestamp"
)

ENVELOPE_MEMBERS = ("before", "after", "source", "op", "ts_ms", "transaction")
OPS = ("r", "c", "u", "d")
UPSERT_OPS = ("r", "c", "u")
SOURCE_TEXT_MEMBERS = ("version", "connector", "name", "db", "schema", "table", "sequence")

# Error types, in the order the checks run.
JSON_DECODE_ERROR = "JSON_DECODE_ERROR"
INVALID_PAYLOAD_STRUCTURE = "INVALID_PAYLOAD_STRUCTURE"
ENVELOPE_VALIDATION_ERROR = "ENVELOPE_VALIDATION_ERROR"
TOPIC_SOURCE_MISMATCH = "TOPIC_SOURCE_MISMATCH"
UNKNOWN_ENTITY_TYPE = "UNKNOWN_ENTITY_TYPE"
EMPTY_RECORD_DATA = "EMPTY_RECORD_DATA"
SCHEMA_CONTRACT_VIOLATION = "SCHEMA_CONTRACT_VIOLATION"
ERROR_TYPES = (
    JSON_DECODE_ERROR,
    INVALID_PAYLOAD_STRUCTURE,
    ENVELOPE_VALIDATION_ERROR,
    TOPIC_SOURCE_MISMATCH,
    UNKNOWN_ENTITY_TYPE,
    EMPTY_RECORD_DATA,
    SCHEMA_CONTRACT_VIOLATION,
)

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def event_id(topic: Column, partition: Column, offset: Column) -> Column:
    """``topic:partition:offset``, a missing partition or offset written 0."""
    return F.concat_ws(
        ":",
        topic,
        F.coalesce(partition.cast("bigint"), F.lit(0)).cast("string"),
        F.coalesce(offset, F.lit(0)).cast("string"),
    )


_BODY_MEMBERS = {
    "before": "_before", "after": "_after", "source": "_source",
    "op": "_op_v", "ts_ms": "_ts_v", "transaction": "_tx_v",
}
_SOURCE_MEMBERS = {
    **{name: f"_s_{name}" for name in SOURCE_TEXT_MEMBERS},
    "txId": "_s_txId", "snapshot": "_s_snapshot", "ts_ms": "_s_ts_ms", "lsn": "_s_lsn",
}
_UPSERT = f"op IN {UPSERT_OPS}"


def _decode(df: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    return df.withColumn("_parsed", J.sealed_parse(F.col("value"))).withColumn("decoded", J.is_sealed(F.col("_parsed")))


def _unwrap(df: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    # The whole document is copied only where it is the body.
    payload, document = (F.try_variant_get("_parsed", path, "variant") for path in (f"{J.DOCUMENT}.payload", J.DOCUMENT))
    df = df.withColumn("_payload", F.when(F.col("decoded"), payload))
    df = df.withColumns({
        "has_payload": F.when(F.col("decoded"), F.col("_payload").isNotNull()),
        "_body": F.when(F.col("decoded"), F.when(F.col("_payload").isNotNull(), F.col("_payload")).otherwise(document)),
    }).drop("_payload", "_parsed")
    df = df.withColumn("body_keys", J.object_keys(F.col("_body")))
    return J.with_sql(df, {"body_is_object": "CASE WHEN decoded THEN body_keys IS NOT NULL END"})


def _source(df: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    df = J.with_members(df, "_body", _BODY_MEMBERS)
    df = J.with_sql(df, {"source_is_object": f"coalesce(body_is_object AND _source__k = '{J.OBJECT}', false)"})
    df = J.with_members(df, "_source", _SOURCE_MEMBERS)
    df = J.with_sql(df, {
        "tx_id": J.integer_like("_s_txId", allow_boolean=False),
        "source_ts_ms": J.integer_like("_s_ts_ms", allow_boolean=False),
        "_position": position("_s_lsn"),
        "version": J.as_string("_s_version"),
        "connector": f"CASE WHEN _s_connector IS NULL THEN 'postgresql' ELSE {J.as_string('_s_connector')} END",
        "name": J.as_string("_s_name"),
        "snapshot": f"""CASE WHEN _s_snapshot IS NULL THEN 'false'
            WHEN _s_snapshot__k = '{J.BOOLEAN}' THEN CAST(try_variant_get(_s_snapshot, '$', 'boolean') AS STRING)
            ELSE {J.as_string('_s_snapshot')} END""",
        "db": J.as_string("_s_db"),
        "schema_name": J.as_string("_s_schema"),
        "table_name": J.as_string("_s_table"),
        "lsn_text": J.as_text("_s_lsn"),
        "sequence": J.as_string("_s_sequence"),
    })
    text_ok = " AND ".join(f"coalesce(_s_{name}__k IN ('{J.NULL}', '{J.STRING}'), true)" for name in SOURCE_TEXT_MEMBERS)
    return J.with_sql(df, {
        "source_ok": f"""CASE WHEN source_is_object THEN {text_ok}
            AND (coalesce(_s_txId__k = '{J.NULL}', true) OR tx_id IS NOT NULL)
            AND coalesce(_s_snapshot__k IN ('{J.NULL}', '{J.STRING}', '{J.BOOLEAN}'), true)
            AND (_s_ts_ms IS NULL OR coalesce(source_ts_ms > 0, false)) END""",
        "lsn_raw": "CASE WHEN source_is_object THEN lsn_text END",
        "lsn_ok": "CASE WHEN source_is_object THEN _position IS NOT NULL END",
        "lsn": "CASE WHEN source_is_object THEN _position END",
    }).drop("_position")


def _envelope(df: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    df = J.with_sql(df, {"_op_s": J.as_string("_op_v"), "_ts_int": J.integer_like("_ts_v", allow_boolean=False)})
    df = df.withColumns({f"{image}_full": J.is_full_object(F.col(image)) for image in ("_before", "_after")})
    objects = " AND ".join(f"coalesce({name}__k IN ('{J.NULL}', '{J.OBJECT}'), true)" for name in ("_before", "_after", "_tx_v"))
    tables = ", ".join(f"'{name}'" for name in entities)
    return J.with_sql(df, {
        "op": "CASE WHEN body_is_object THEN _op_s END",
        "envelope_ok": f"""CASE WHEN body_is_object THEN coalesce(
            size(array_except(body_keys, array{ENVELOPE_MEMBERS})) = 0
            AND _op_s IN {OPS}
            AND (_ts_v IS NULL OR _ts_int > 0)
            AND source_ok
            AND (table_name IS NULL OR length(table_name) = 0 OR lower(table_name) IN ({tables}))
            AND {objects}
            AND CASE WHEN _op_s = 'd' THEN _before_full OR _after_full ELSE _after_full END
            AND lsn_ok, false) END""",
        "env_ts_ms": "CASE WHEN _ts_v IS NULL THEN _clock_ms ELSE _ts_int END",
    })


def _route(df: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    of_topic = " ".join(f"WHEN contains(lower(topic), '{e.marker}') THEN '{name}'" for name, e in entities.items())
    df = J.with_sql(df, {
        "topic_entity": f"CASE {of_topic} END",
        "source_entity": "CASE WHEN length(table_name) > 0 THEN lower(table_name) END",
    })
    df = J.with_sql(df, {"route": """CASE WHEN envelope_ok THEN CASE
        WHEN source_entity <> topic_entity THEN 'mismatch'
        WHEN coalesce(source_entity, topic_entity) IS NOT NULL THEN 'ok' ELSE 'unknown' END END"""})
    return J.with_sql(df, {"entity": "CASE WHEN route = 'ok' THEN coalesce(source_entity, topic_entity) END"})


def _image(df: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    df = J.with_sql(df, {"_image": f"""CASE WHEN route = 'ok' THEN CASE
        WHEN {_UPSERT} THEN _after WHEN _before_full THEN _before ELSE _after END END"""})
    df = df.withColumn("image_keys", J.object_keys(F.col("_image")))
    return J.with_sql(df, {"empty_image": "CASE WHEN route = 'ok' THEN coalesce(size(image_keys) = 0, true) END"})


def _contract(df: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    problems, key_text, values = [], [], {}
    for name, entity in entities.items():
        # Each entity reads only its own rows' images.
        prefix = f"_m_{name}_"
        df = J.with_sql(df, {f"_image_{name}": f"CASE WHEN entity = '{name}' THEN _image END"})
        df = entity.with_image_members(df, f"_image_{name}", prefix).drop(f"_image_{name}")
        df = entity.with_values(df, prefix)
        problems.append(f"WHEN '{name}' THEN {entity.problems(prefix, 'image_keys')}")
        key_text.append(f"WHEN '{name}' THEN {J.as_text(f'{prefix}{entity.key}')}")
        members = ", ".join(f"'{member}', `{prefix}{member}__n`" for member in entity.member_names)
        values[f"_v_{name}"] = f"CASE WHEN entity = '{name}' THEN named_struct({members}) END"
    df = J.with_sql(df, {
        "_problems": f"CASE WHEN NOT empty_image AND {_UPSERT} THEN CASE entity {' '.join(problems)} END END",
        "_key_text": f"CASE WHEN NOT empty_image THEN CASE entity {' '.join(key_text)} END END",
        **values,
    }).drop(*(f"_m_{name}_{member}__n" for name, entity in entities.items() for member in entity.member_names))
    return J.with_sql(df, {
        "delete_key": "CASE WHEN op = 'd' THEN _key_text END",
        "violations": "array_sort(array_distinct(transform(_problems, p -> p.member)))",
        "contract_ok": f"CASE WHEN NOT empty_image THEN CASE WHEN {_UPSERT} THEN size(_problems) = 0 ELSE _key_text IS NOT NULL END END",
    })


def _outcome(df: DataFrame, entities: dict[str, Entity]) -> DataFrame:
    df = J.with_sql(df, {"error_type": f"""CASE
        WHEN NOT decoded THEN '{JSON_DECODE_ERROR}'
        WHEN NOT body_is_object THEN '{INVALID_PAYLOAD_STRUCTURE}'
        WHEN NOT envelope_ok THEN '{ENVELOPE_VALIDATION_ERROR}'
        WHEN route = 'mismatch' THEN '{TOPIC_SOURCE_MISMATCH}'
        WHEN route = 'unknown' THEN '{UNKNOWN_ENTITY_TYPE}'
        WHEN empty_image THEN '{EMPTY_RECORD_DATA}'
        WHEN NOT contract_ok THEN '{SCHEMA_CONTRACT_VIOLATION}' END"""})
    df = J.with_sql(df, {
        "status": f"CASE WHEN error_type IS NULL THEN '{ACCEPTED}' ELSE '{QUARANTINED}' END",
        "out_entity": f"CASE WHEN error_type = '{TOPIC_SOURCE_MISMATCH}' THEN source_entity ELSE entity END",
        "out_op": "CASE WHEN envelope_ok THEN op END",
        "key": f"""CASE WHEN error_type IS NULL THEN _key_text
            WHEN error_type = '{SCHEMA_CONTRACT_VIOLATION}' THEN coalesce(_key_text, '') END""",
    })
    return df.withColumn("event_id", event_id(F.col("topic"), F.col("partition"), F.col("offset")))


# The stages in order; each needs the columns of those before it.
DECODE, UNWRAP, SOURCE, ENVELOPE, ROUTE, IMAGE, CONTRACT, OUTCOME = STAGES = (
    _decode, _unwrap, _source, _envelope, _route, _image, _contract, _outcome
)


def classify(
    messages: DataFrame,
    clock: Column | None = None,
    entities: dict[str, Entity] = ENTITIES,
    last: Callable[[DataFrame, dict[str, Entity]], DataFrame] = OUTCOME,
) -> DataFrame:
    """Add every stage's columns to a message DataFrame, up to the stage ``last``.

    ``messages`` needs ``topic``, ``partition``, ``offset`` and ``value``;
    other columns are carried. ``clock`` is the run's processing time, used
    where an envelope or source block has no ``ts_ms``; pass a fixed value so
    a rerun gives the same rows.

    Members are pulled out of the document into their own columns, each with
    its JSON kind, so every later check refers to small columns rather than
    re-reading the document.
    """
    clock = clock if clock is not None else F.current_timestamp()
    df = messages.withColumn("_clock_ms", F.unix_millis(clock.cast("timestamp")))
    for stage in STAGES[: STAGES.index(last) + 1]:
        df = stage(df, entities)
    df = df.drop("_clock_ms")
    # Observing the outcome counts records them as query metrics and also
    # fences the cascade: Catalyst does not push later filters through an
    # observation, so a filter on, say, ``status`` is not rewritten into a
    # copy of every stage's expression evaluated at the scan.
    counts = {"accepted": ACCEPTED, "quarantined": QUARANTINED} if last is OUTCOME else {}
    return df.observe(
        f"classified_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("processed_events"),
        *(F.count_if(F.col("status") == status).alias(name) for name, status in counts.items()),
    )


def error_detail(df: DataFrame) -> DataFrame:
    """Add ``error_message`` and ``stack_trace`` describing why a message was rejected."""
    et = F.col("error_type")
    # The stage that failed, and which of its rules, as SQL text.
    failed = {
        JSON_DECODE_ERROR: ("decode", "'json_syntax'"),
        INVALID_PAYLOAD_STRUCTURE: ("unwrap", "'object_body'"),
        ENVELOPE_VALIDATION_ERROR: ("envelope", """concat_ws(', ', 'envelope_rules',
            CASE WHEN NOT coalesce(source_ok, false) THEN 'source_block' END,
            CASE WHEN NOT coalesce(lsn_ok, false) THEN 'log_position' END)"""),
        TOPIC_SOURCE_MISMATCH: ("routing", "concat('same_entity: topic=', topic_entity, ', table=', source_entity)"),
        UNKNOWN_ENTITY_TYPE: ("routing", "concat('known_entity: topic=', topic)"),
        EMPTY_RECORD_DATA: ("image", "'not_empty'"),
        SCHEMA_CONTRACT_VIOLATION: ("contract", """CASE WHEN op = 'd' THEN concat(_delete_key_member, ': missing')
            ELSE array_join(transform(array_sort(_problems), p -> concat(p.member, ': ', p.rule)), '; ') END"""),
    }
    message = " ".join(f"WHEN '{error}' THEN concat('{stage}: ', {rule})" for error, (stage, rule) in failed.items())
    stage = (
        F.when(et == JSON_DECODE_ERROR, F.lit("stage=decode; rule=json_syntax"))
        .when(et == ENVELOPE_VALIDATION_ERROR, F.lit("stage=envelope"))
        .when(
            et == SCHEMA_CONTRACT_VIOLATION,
            F.concat(
                F.lit("stage=contract; rule="),
                F.coalesce(F.array_join(F.col("violations"), ","), F.col("_delete_key_member")),
            ),
        )
    )
    key_member = F.lit(None).cast("string")
    for name, ent in ENTITIES.items():
        key_member = F.when(F.col("entity") == name, F.lit(ent.key)).otherwise(key_member)
    return (
        df.withColumn("_delete_key_member", key_member)
        .withColumns({"error_message": F.expr(f"CASE error_type {message} END"), "stack_trace": stage})
        .drop("_delete_key_member")
    )


# -- per-stage views -----------------------------------------------------------

POSITION = ["topic", "partition", "offset"]


def decode_stage(c: DataFrame) -> DataFrame:
    return c.select(*POSITION, "value", "decoded")


def unwrap_stage(c: DataFrame) -> DataFrame:
    return c.where("decoded").select(*POSITION, "has_payload", "body_is_object", "body_keys")


def source_stage(c: DataFrame) -> DataFrame:
    return c.where("source_is_object").select(
        *POSITION, "source_ok", "version", "connector", "name", "snapshot", "source_ts_ms",
        "db", "schema_name", "table_name", "tx_id", "lsn_text", "sequence",
    )


def position_stage(c: DataFrame) -> DataFrame:
    return c.where("source_is_object").select(*POSITION, "lsn_raw", "lsn_ok", "lsn")


def envelope_stage(c: DataFrame) -> DataFrame:
    return c.where("body_is_object").select(*POSITION, "op", "envelope_ok")


def routing_stage(c: DataFrame) -> DataFrame:
    return c.where("envelope_ok").select(
        *POSITION, "topic_entity", "source_entity", "entity", "route"
    )


def image_stage(c: DataFrame) -> DataFrame:
    return c.where(F.col("route") == "ok").select(
        *POSITION, "entity", "op", "image_keys", "empty_image"
    )


def contract_stage(c: DataFrame, entity: Entity) -> DataFrame:
    """Contract results for one entity's insert, update and snapshot images."""
    passes = F.col("contract_ok")
    vals = F.col(f"_v_{entity.name}")
    normalised = [
        F.when(passes, vals[m.name]).alias(m.name)
        for m in entity.members
        if m.kind not in ("text", "optional_text") or m.choices is not None
    ]
    return c.where(
        (F.col("entity") == entity.name) & F.col("op").isin(*UPSERT_OPS) & ~F.col("empty_image")
    ).select(
        *POSITION,
        F.expr(J.as_string(f"_m_{entity.name}_{entity.key}")).alias(entity.key),
        passes.alias("passes"),
        F.col("violations"),
        *normalised,
    )


def delete_key_stage(c: DataFrame) -> DataFrame:
    return c.where((F.col("route") == "ok") & (F.col("op") == "d")).select(
        *POSITION, "entity", F.col("delete_key").alias("key"),
        F.col("delete_key").isNotNull().alias("passes"),
    )


def outcomes(c: DataFrame) -> DataFrame:
    return c.select(
        "event_id", "status", "error_type",
        F.col("out_entity").alias("entity"), F.col("out_op").alias("op"), "key",
    )
