"""Feeds of single events for other systems, taken from accepted changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.entities import Entity
from ledgerline.operators import validation as V


def turned_to(classified: DataFrame, entity: Entity, member: str, value: str, columns: list[str]) -> DataFrame:
    """Accepted changes that turn ``member`` to ``value``: ``columns`` and the source's commit time.

    The row before must not have the value already, whatever its case. An insert or a change without
    a before image counts as a turn. Copies of a change give equal rows.
    """
    row = F.col(f"_v_{entity.name}")
    before: Column = F.upper(F.try_variant_get("_before", f"$.{member}", "string"))
    turned = (row[member] == value) & ~F.coalesce(before == value, F.lit(False))
    accepted = (F.col("status") == V.ACCEPTED) & (F.col("out_entity") == entity.name) & (F.col("op") != "d")
    return classified.where(accepted & turned).select(*(row[c].alias(c) for c in columns), F.col("source_ts_ms").alias("committed_ms"))
