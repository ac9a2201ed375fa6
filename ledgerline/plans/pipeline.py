"""One ingestion batch: validate, quarantine, append changelogs, merge state.

The same function runs a bounded replay and every streaming micro-batch.
Writes happen in this order: quarantine, changelogs, then state. A failure
anywhere fails the batch. A rerun keeps the first attempt's clock and replaces
the batch's own changelog and quarantine output; because the merge is "greatest
position wins", re-applying changes that already reached state is harmless.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.entities import ENTITIES, Entity
from ledgerline.operators import validation as V
from ledgerline.operators.changelog import (
    ARRIVAL,
    AUDIT_INPUTS,
    MESSAGE_PARTS,
    arrival,
    bronze_rows,
    change_inputs,
    change_rows,
    delete_inputs,
)
from ledgerline.operators.quarantine import REJECT_INPUTS, quarantine_records
from ledgerline.operators.state import state_from_changelog
from ledgerline.sources.lakehouse import Lakehouse
from ledgerline.sources.tables import spread

# Hook points a caller can use to observe (or, in tests, interrupt) a batch.
AFTER_CHANGELOG = "after_changelog"


def now_clock() -> Column:
    """The current time as a fixed literal, so every row of a batch shares one value."""
    return F.lit(datetime.now(timezone.utc)).cast("timestamp")


def bootstrap_state(lake: Lakehouse, entity: Entity, clock: Column) -> None:
    """Write the first state from the existing changelog when no state exists yet."""
    if lake.has_state(entity.name):
        return
    base = lake.base_changelogs.get(entity.name)
    if base is None:
        return
    lake.write_state(entity.name, state_from_changelog(base, entity, clock))


def ingest_batch(
    lake: Lakehouse,
    messages: DataFrame,
    batch: int | str,
    clock: Column | None = None,
    entities: dict[str, Entity] = ENTITIES,
    hook: Callable[[str, int | str], None] | None = None,
    only_entities: tuple[str, ...] | None = None,
) -> dict[str, int]:
    """Ingest one batch of raw messages into ``lake``; returns its counters.

    ``batch`` names the batch within the lake; the same name means another
    attempt at the same messages. ``only_entities`` limits which entities'
    changelog and state are written (rejects are always quarantined).
    """
    clock = lake.batch_clock(batch, clock if clock is not None else now_clock())
    # The classified batch feeds the counters, the quarantine, both changelogs
    # and both merges, so it is computed once; the saved rows outlive a lost executor.
    # Only what these are made from is saved, and each part only of the messages that need it: writing it all
    # costs more than validating.
    targets = [n for n in entities if only_entities is None or n in only_entities]
    written = (F.col("status") == V.ACCEPTED) & F.col("out_entity").isin(targets)
    needed_if = {
        "value": F.col("status") == V.QUARANTINED,
        **dict.fromkeys(MESSAGE_PARTS, written),
        **dict.fromkeys(delete_inputs(entities.values()), written & (F.col("op") == "d")),
    }
    needed = [*change_inputs(entities.values()), *AUDIT_INPUTS, *REJECT_INPUTS, "value"]
    parts = [F.when(needed_if[c], F.col(c)).alias(c) if c in needed_if else F.col(c) for c in needed]
    with lake.saved(V.classify(spread(messages, lake.spark), clock, entities).select(*parts)) as classified:
        return ingest_classified(lake, classified, batch, clock, entities, hook, only_entities)


def ingest_classified(
    lake: Lakehouse,
    classified: DataFrame,
    batch: int | str,
    clock: Column,
    entities: dict[str, Entity] = ENTITIES,
    hook: Callable[[str, int | str], None] | None = None,
    only_entities: tuple[str, ...] | None = None,
) -> dict[str, int]:
    """Like ``ingest_batch``, for messages already validated and stored with ``clock``."""
    targets = [n for n in entities if only_entities is None or n in only_entities]
    for name in targets:
        bootstrap_state(lake, entities[name], clock)
    counts = classified.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("status") == V.ACCEPTED).alias("accepted"),
        *[
            F.count_if((F.col("status") == V.ACCEPTED) & (F.col("out_entity") == n)).alias(n)
            for n in entities
        ],
    ).first()
    quarantined = counts["processed"] - counts["accepted"]
    if quarantined:
        lake.write_quarantine(quarantine_records(classified, clock), batch)

    targets = [n for n in targets if counts[n]]
    bronze = bronze_rows(classified, clock, {ARRIVAL: arrival()})
    for name in targets:
        lake.append_changelog(name, bronze.where(F.col("entity") == name).drop("entity"), batch)
    if hook is not None and counts["processed"]:
        hook(AFTER_CHANGELOG, batch)

    for name in targets:
        lake.merge_state(name, change_rows(classified, entities[name]), clock)
    appended = sum(counts[n] for n in targets)
    return {
        "processed_events": counts["processed"],
        "bronze_appended": appended,
        "silver_upserts": appended,
        "quarantined_errors": quarantined,
    }
