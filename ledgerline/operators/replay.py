"""Replays of a change sequence, computed without a driver-side loop.

Merging batch after batch is the same as taking, per key, a running maximum
of the batches' winners. So a replay of many micro-batches is one
aggregation per (key, batch), one running maximum per key over that key's
batch winners (spread over tasks, however hot the key) and one small window over
the per-batch totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.entities import Entity
from ledgerline.operators.ranking import with_global_rank, with_running_max
from ledgerline.operators.state import (
    active,
    arrival_order,
    later_last,
    pick_latest,
    position,
    state_columns,
)


def _pos_struct(lsn: Column, ts: Column, *rest: Column) -> Column:
    p = position(lsn, ts)
    return F.struct(p[0].alias("lsn"), p[1].alias("ts"), *rest)


def microbatch_replay(
    target: DataFrame, changes: DataFrame, entity: Entity, batch_size: int
) -> DataFrame:
    """Merge ``changes`` into ``target`` in consecutive batches of ``batch_size`` rows
    in arrival order and report each batch's merge counts and resulting state size.

    ``changes`` are typed change rows with the arrival columns (broker_ts,
    partition, offset, value). Returns batch_no, changes, inserted, updated,
    deleted, ignored, active_rows, tombstones.
    """
    key = entity.key
    arrival = arrival_order(("broker_ts", "partition", "offset", "value"))
    ranked = with_global_rank(changes, [*arrival])
    ranked = ranked.withColumn("batch_no", (F.floor(F.col("_rank") / batch_size) + 1).cast("bigint"))

    win_order = F.struct(*[o.alias(f"o{i}") for i, o in enumerate([*position(F.col("_lsn"), F.col("ts_ms")), *arrival])])
    per_batch = ranked.groupBy(key, "batch_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(
            _pos_struct(F.col("_lsn"), F.col("ts_ms"), F.lit(1).alias("src"), F.col("batch_no").alias("b"),
                        F.col("_is_deleted").alias("del")),
            win_order,
        ).alias("w"),
    )
    null_keys = per_batch.where(F.col(key).isNull())
    keyed = per_batch.where(F.col(key).isNotNull())
    stored = target.select(
        key,
        _pos_struct(F.col("_lsn"), F.col("ts_ms"), F.lit(0).alias("src"), F.lit(0).cast("bigint").alias("b"),
                    F.coalesce(F.col("_is_deleted"), F.lit(False)).alias("del")).alias("t"),
    )
    keyed = keyed.join(stored, key, "left")
    keyed = with_running_max(keyed, [key], ["batch_no"], "w", "_prev_w")
    prev = F.greatest(F.col("t"), F.col("_prev_w"))
    keyed = keyed.withColumn("prev", prev).withColumn("after", F.greatest(F.col("prev"), F.col("w")))
    absent = F.col("prev").isNull()
    w_pos = F.struct(F.col("w.lsn"), F.col("w.ts"))
    p_pos = F.struct(F.col("prev.lsn"), F.col("prev.ts"))
    is_d = F.col("w.del")
    outcome = (
        F.when(absent & ~is_d, F.lit("inserted"))
        .when(absent & is_d, F.lit("deleted"))
        .when((w_pos >= p_pos) & is_d, F.lit("deleted"))
        .when(w_pos >= p_pos, F.lit("updated"))
        .otherwise(F.lit("ignored"))
    )

    def live(s: str) -> Column:
        return F.when(F.col(s).isNotNull() & ~F.col(f"{s}.del"), 1).otherwise(0)

    def tomb(s: str) -> Column:
        return F.when(F.col(s).isNotNull() & F.col(f"{s}.del"), 1).otherwise(0)

    rows = keyed.select(
        "batch_no", "n", outcome.alias("o"),
        (live("after") - live("prev")).alias("d_live"),
        (tomb("after") - tomb("prev")).alias("d_tomb"),
    ).unionByName(
        null_keys.select(
            "batch_no", "n", F.lit("ignored").alias("o"),
            F.lit(0).alias("d_live"), F.lit(0).alias("d_tomb"),
        )
    )
    totals = rows.groupBy("batch_no").agg(
        F.sum("n").cast("bigint").alias("changes"),
        F.count_if(F.col("o") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("o") == "updated").cast("bigint").alias("updated"),
        F.count_if(F.col("o") == "deleted").cast("bigint").alias("deleted"),
        (F.count_if(F.col("o") == "ignored") + F.sum(F.col("n") - 1)).cast("bigint").alias("ignored"),
        F.sum("d_live").cast("bigint").alias("d_live"),
        F.sum("d_tomb").cast("bigint").alias("d_tomb"),
    )
    start = target.agg(
        F.lit(0).cast("bigint").alias("batch_no"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("changes", "inserted", "updated", "deleted", "ignored")],
        F.count_if(~F.coalesce(F.col("_is_deleted"), F.lit(False))).cast("bigint").alias("d_live"),
        F.count_if(F.coalesce(F.col("_is_deleted"), F.lit(False))).cast("bigint").alias("d_tomb"),
    )
    upto = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    return (
        totals.unionByName(start)
        .withColumns(
            {
                "active_rows": F.sum("d_live").over(upto).cast("bigint"),
                "tombstones": F.sum("d_tomb").over(upto).cast("bigint"),
            }
        )
        .where(F.col("batch_no") >= 1)
        .select(
            "batch_no", "changes", "inserted", "updated", "deleted", "ignored",
            "active_rows", "tombstones",
        )
    )


def orphan_delete_parity(
    stored_changes: DataFrame, new_changes: DataFrame, entity: Entity, synced_at: Column | None = None
) -> DataFrame:
    """State as built one change per merge, dropping deletes for keys not stored yet.

    ``stored_changes`` (standardised changelog rows) come first, by
    ``(ingested_at, offset)``; then ``new_changes`` (typed change rows) in
    arrival order. A key's row is created by its first non-delete change;
    deletes before it are dropped, and from then on the greatest
    ``(lsn, ts_ms)`` wins, a later change winning a full tie. This equals the
    one-at-a-time fold, computed as aggregations and one join.
    """
    synced_at = synced_at if synced_at is not None else F.current_timestamp()
    key = entity.key
    cols = state_columns(entity)
    first = stored_changes.select(
        *cols,
        F.struct(
            F.lit(0).alias("phase"),
            *[c.alias(f"a{i}") for i, c in enumerate(later_last(F.col("ingested_at")) + later_last(F.col("offset")))],
            *[F.lit(None).cast(t).alias(f"b{i}") for i, t in enumerate(["boolean", "timestamp", "boolean", "int", "boolean", "bigint", "boolean", "string"])],
        ).alias("_pos"),
    )
    second = new_changes.select(
        *cols,
        F.struct(
            F.lit(1).alias("phase"),
            *[F.lit(None).cast(t).alias(f"a{i}") for i, t in enumerate(["boolean", "timestamp", "boolean", "bigint"])],
            *[c.alias(f"b{i}") for i, c in enumerate(arrival_order(("broker_ts", "partition", "offset", "value")))],
        ).alias("_pos"),
    )
    rows = first.unionByName(second).where(F.col(key).isNotNull())
    upserts = rows.where(~F.col("_is_deleted"))
    created = upserts.groupBy(key).agg(F.min("_pos").alias("_created"))
    later_deletes = (
        rows.where(F.col("_is_deleted"))
        .join(created, key)
        .where(F.col("_pos") > F.col("_created"))
        .drop("_created")
    )
    candidates = upserts.unionByName(later_deletes)
    order = [*position(F.col("_lsn"), F.col("ts_ms")), F.col("_pos")]
    winners = pick_latest(candidates, key, order, cols)
    return winners.select(*cols, synced_at.cast("timestamp").alias("_last_synced_at"))


def tombstone_lifecycle(all_changes: DataFrame, state: DataFrame, entity: Entity) -> DataFrame:
    """For every key ever deleted: distinct deletes, last delete position, current flag,
    and whether a newer change revived it."""
    key = entity.key
    deletes = (
        all_changes.where(F.col("_is_deleted") & F.col(key).isNotNull())
        .select(key, *[c.alias(n) for c, n in zip(position(F.col("_lsn"), F.col("ts_ms")), ("l", "t"))])
        .groupBy(key)
        .agg(
            F.count_distinct("l", "t").cast("bigint").alias("deletes"),
            F.max("l").alias("last_delete_lsn"),
        )
    )
    return deletes.join(state.select(key, "_is_deleted", "_lsn"), key, "left").select(
        key, "deletes", "last_delete_lsn", "_is_deleted", "_lsn",
        (~F.coalesce(F.col("_is_deleted"), F.lit(True))).alias("revived"),
    )


def stale_change_report(changes: DataFrame, state: DataFrame, entity: Entity) -> DataFrame:
    """Accepted changes that won in current state versus those that arrived stale.

    Changes are first counted per (key, position), which collapses a hot key
    before it is joined with the state.
    """
    key = entity.key
    per_pos = (
        changes.select(key, *[c.alias(n) for c, n in zip(position(F.col("_lsn"), F.col("ts_ms")), ("l", "t"))])
        .groupBy(key, "l", "t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    st = state.select(key, F.col("_lsn").alias("sl"), F.col("ts_ms").alias("st"))
    joined = per_pos.join(st, key, "left")
    winning = (F.col("l") == F.coalesce(F.col("sl"), F.lit(0))) & (F.col("t") == F.col("st"))
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce(F.sum(F.when(winning, F.col("n")).otherwise(0)), F.lit(0)).cast("bigint").alias("winning"),
        F.coalesce(F.sum(F.when(~winning | winning.isNull(), F.col("n")).otherwise(0)), F.lit(0)).cast("bigint").alias("stale"),
        F.count_distinct(F.when(~winning | winning.isNull(), F.col(key))).cast("bigint").alias("stale_keys"),
    ).select(F.lit(entity.name).alias("entity"), "accepted", "winning", "stale", "stale_keys")


def active_rows(state: DataFrame) -> DataFrame:
    return active(state)
