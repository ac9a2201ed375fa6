"""Current state (Silver) from changes: the central ordering rule.

Per key the change with the greatest ``(log position, ts_ms)`` wins and a
winning delete stays as a tombstone. Because "greatest wins" is associative
and commutative, state is a plain aggregation: ``groupBy(key)`` with
``max_by(row, ordering)``. Spark aggregates partially before the shuffle,
so a key that takes a third of all changes is collapsed on the map side
and never lands whole on one task. Any order, duplication or batching of the
same changes gives the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.entities import Entity
from ledgerline.operators.changelog import ARRIVAL, standardize_changes

META_COLUMNS = ["_cdc_op", "ts_ms", "_lsn", "_is_deleted"]


def state_columns(entity: Entity) -> list[str]:
    return [*entity.member_names, *META_COLUMNS]


def later_last(col: Column) -> list[Column]:
    """Ordering fields that rank NULL above every value (NULL arrives last)."""
    return [col.isNull(), col]


MERGE_ARRIVAL = ("broker_ts", "partition", "offset")


def arrival_order(columns=MERGE_ARRIVAL) -> list[Column]:
    """Ordering fields for topic-record arrival (later wins; NULL counts as latest)."""
    out: list[Column] = []
    for c in columns:
        out += later_last(F.col(c))
    return out


def pick_latest(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: the row whose ``order`` fields are greatest.

    Rows tied on every ordering field are copies of one change and
    interchangeable. Implemented as an aggregation, so it partially
    aggregates before shuffling.
    """
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(c) for c in columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(row, ordering).alias("_w"))
        .select("_w.*")
    )


def position(lsn: Column, ts: Column) -> list[Column]:
    """The (log position, time) pair that orders changes; a missing position counts as 0."""
    return [F.coalesce(lsn, F.lit(0).cast("bigint")), F.coalesce(ts, F.lit(0).cast("bigint"))]


def latest_per_key(changelog: DataFrame) -> DataFrame:
    """The latest stored change per key: greatest ``(cdc_lsn, ts_ms)``, then later
    ``ingested_at``, then greater ``offset``."""
    order = [*position(F.col("cdc_lsn"), F.col("ts_ms")), F.col("ingested_at"), F.col("offset")]
    cols = ["key", "event_id", "op", "cdc_lsn", "ts_ms", "ingested_at"]
    return pick_latest(changelog, "key", order, cols)


def _with_sync(df: DataFrame, entity: Entity, synced_at: Column) -> DataFrame:
    return df.select(*state_columns(entity), synced_at.cast("timestamp").alias("_last_synced_at"))


def state_from_changelog(
    changelog: DataFrame, entity: Entity, synced_at: Column | None = None
) -> DataFrame:
    """Build current state from a stored changelog alone, keeping tombstones.

    Unlike a first load that skips deleted keys, a key whose latest change is
    a delete is kept as a tombstone, so a late older change can never revive it.

    Among changes at one position the later written one wins. Changes written in one
    batch share that time; if the changelog has their arrival (``Lakehouse.changelog``
    gives it on request), the later arrival wins, as in ``merge_changes``.
    """
    synced_at = synced_at if synced_at is not None else F.current_timestamp()
    std = standardize_changes(changelog, entity)
    order = [*position(F.col("_lsn"), F.col("ts_ms")), F.col("ingested_at"), F.col("offset")]
    if ARRIVAL in std.columns:
        arrived = [F.col(ARRIVAL)[c] for c in MERGE_ARRIVAL]
        order[2:2] = [F.col(ARRIVAL).isNotNull()]
        order[-1:] = [*(field for c in arrived for field in later_last(c)), F.col("offset")]
    return _with_sync(pick_latest(std, entity.key, order, state_columns(entity)), entity, synced_at)


def merge_changes(
    target: DataFrame | None,
    changes: DataFrame,
    entity: Entity,
    synced_at: Column | None = None,
) -> DataFrame:
    """Merge typed change rows into a state table; returns the new state.

    Per key the winner is the greatest ``(lsn, ts_ms)`` over the stored row
    and the changes; on a full tie a change beats the stored row and the
    later-arriving change wins. A winning delete leaves a tombstone, also for
    keys not stored yet. A stale change changes nothing; a newer change
    revives a tombstone. The merge validates no business rule.

    Stored rows and changes are aggregated together, whatever their number:
    each task first reduces its rows to one per key. Rows without a key are
    dropped.
    """
    synced_at = synced_at if synced_at is not None else F.current_timestamp()
    key = entity.key
    cols = state_columns(entity)
    arrival_cols = [c for c in MERGE_ARRIVAL if c in changes.columns]
    src = changes.select(
        *cols,
        F.lit(1).alias("_src"),
        *[F.col(c) for c in arrival_cols],
        *[F.lit(None).cast(t).alias(c) for c, t in _ARRIVAL_TYPES.items() if c not in arrival_cols],
        F.lit(None).cast("timestamp").alias("_prev_sync"),
    )
    order = [*position(F.col("_lsn"), F.col("ts_ms")), F.col("_src"), *arrival_order()]
    carry = [*cols, "_src", "_prev_sync"]

    def finish(winners: DataFrame) -> DataFrame:
        return winners.select(
            *cols,
            F.when(F.col("_src") == 1, synced_at.cast("timestamp"))
            .otherwise(F.col("_prev_sync"))
            .alias("_last_synced_at"),
        )

    if target is None:
        return finish(pick_latest(src, key, order, carry))

    def as_rows(t: DataFrame) -> DataFrame:
        return t.select(
            *cols,
            F.lit(0).alias("_src"),
            *[F.lit(None).cast(tp).alias(c) for c, tp in _ARRIVAL_TYPES.items()],
            F.col("_last_synced_at").alias("_prev_sync"),
        )

    return finish(pick_latest(as_rows(target).unionByName(src), key, order, carry))


_ARRIVAL_TYPES = {"broker_ts": "timestamp", "partition": "int", "offset": "bigint"}


def resync(stored: DataFrame, snapshot: DataFrame, entity: Entity, lsn: int, synced_at: Column) -> DataFrame:
    """State after a fresh source snapshot taken at log position ``lsn``.

    Rows changed after the snapshot stay. All others take the snapshot's values, or become
    tombstones where the snapshot lacks them: they were deleted while no changes came through. Every such row
    is placed at ``lsn``, so a late change from before the snapshot cannot alter it.
    """
    key, names = entity.key, entity.member_names
    old = stored.where(F.col(key).isNotNull()).select(key, F.struct(*state_columns(entity), "_last_synced_at").alias("_old"))
    fresh = snapshot.where(F.col(key).isNotNull()).select(key, F.struct(*names).alias("_fresh"))
    found = F.col("_fresh").isNotNull()
    time = F.lit(None).cast("bigint")
    taken = F.struct(
        *(F.when(found, F.col(f"_fresh.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in names),
        F.when(found, F.lit("r")).otherwise(F.lit("d")).alias("_cdc_op"), time.alias("ts_ms"),
        F.lit(lsn).cast("bigint").alias("_lsn"), (~found).alias("_is_deleted"), synced_at.cast("timestamp").alias("_last_synced_at"),
    )
    newer = F.coalesce(F.col("_old._lsn") > lsn, F.lit(False))
    return old.join(fresh, key, "full").select(F.when(newer, F.col("_old")).otherwise(taken).alias("_row")).select("_row.*")


def overlay(stored: DataFrame, newer: list[DataFrame], entity: Entity) -> DataFrame:
    """A stored state with the winners of later merges laid over it, oldest merge first.

    Per key the greatest position wins, and of equal ones the latest merge. Stored rows of
    other keys pass through as they are: if the changed keys are few, Spark sends
    them to every task and the stored state is not shuffled.
    """
    if not newer:
        return stored
    key, columns = entity.key, [*state_columns(entity), "_last_synced_at"]
    changes = None
    for age, rows in enumerate(newer, 1):
        rows = rows.select(*columns, F.lit(age).alias("_age"))
        changes = rows if changes is None else changes.unionByName(rows)
    changed = changes.select(key).distinct()
    touched = stored.join(changed, key, "left_semi").select(*columns, F.lit(0).alias("_age"))
    order = [*position(F.col("_lsn"), F.col("ts_ms")), F.col("_age")]
    latest = pick_latest(touched.unionByName(changes), key, order, columns)
    return stored.join(changed, key, "left_anti").select(*columns).unionByName(latest)


def merge_stats(
    target: DataFrame | None,
    changes: DataFrame,
    entity: Entity,
) -> DataFrame:
    """What one merge of ``changes`` into ``target`` does, as one row.

    Per key only the batch's winner can apply; the other batch rows are
    ignored. The winner is inserted (new key, not a delete), deleted (a
    delete on a new key, kept as a tombstone, or a delete at or above the
    stored position), updated (at or above, not a delete) or ignored (below).
    The four counts sum to the incoming rows.
    """
    key = entity.key
    order = [*position(F.col("_lsn"), F.col("ts_ms")), *arrival_order()]
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    win = F.struct(
        F.col("_cdc_op").alias("op"),
        F.coalesce(F.col("_lsn"), F.lit(0).cast("bigint")).alias("lsn"),
        F.coalesce(F.col("ts_ms"), F.lit(0).cast("bigint")).alias("ts"),
    )
    per_key = (
        changes.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), F.max_by(win, ordering).alias("w"))
    )
    if target is not None:
        stored = target.select(
            key,
            F.struct(*[c.alias(f"p{i}") for i, c in enumerate(position(F.col("_lsn"), F.col("ts_ms")))]).alias("t"),
        )
        joined = per_key.join(stored, key, "left")
    else:
        joined = per_key.withColumn("t", F.lit(None).cast("struct<p0:bigint,p1:bigint>"))
    w_pos = F.struct(F.col("w.lsn").alias("p0"), F.col("w.ts").alias("p1"))
    is_d = F.col("w.op") == "d"
    absent = F.col("t").isNull()
    at_or_above = w_pos >= F.col("t")
    null_key = F.col(key).isNull()
    outcome = (
        F.when(null_key, F.lit("ignored"))
        .when(absent & ~is_d, F.lit("inserted"))
        .when(absent & is_d, F.lit("deleted"))
        .when(at_or_above & is_d, F.lit("deleted"))
        .when(at_or_above, F.lit("updated"))
        .otherwise(F.lit("ignored"))
    )
    counted = joined.select(F.col("n"), outcome.alias("o"))
    agg = counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("incoming"),
        F.count_if(F.col("o") == "inserted").cast("bigint").alias("inserted"),
        F.count_if(F.col("o") == "updated").cast("bigint").alias("updated"),
        F.count_if(F.col("o") == "deleted").cast("bigint").alias("deleted"),
        # Every batch row but a key's winner is ignored, and so is a winner below the stored row.
        (F.count_if(F.col("o") == "ignored") + F.coalesce(F.sum(F.col("n") - 1), F.lit(0)))
        .cast("bigint")
        .alias("ignored"),
    )
    return agg.select(
        F.lit(entity.name).alias("entity"), "incoming", "inserted", "updated", "deleted", "ignored"
    )


def as_of(changelog: DataFrame, max_lsn: int) -> DataFrame:
    """Changelog rows at or before a log position; rows without a position (0) are kept."""
    return changelog.where(F.coalesce(F.col("cdc_lsn"), F.lit(0)) <= F.lit(max_lsn))


def active(state: DataFrame) -> DataFrame:
    """Live rows of a state table: a null deletion flag counts as live."""
    return state.where(~F.coalesce(F.col("_is_deleted"), F.lit(False)))
