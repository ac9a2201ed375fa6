"""Which stored rows tell something about one person or company, to erase them on request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERASED = "_erased"


def keys_of(changelog: DataFrame, member: str, value: str) -> DataFrame:
    """Keys of which any before or after image ever had ``value`` in ``member``."""
    has = [F.coalesce(F.try_variant_get(F.try_parse_json(c), f"$.{member}", "string") == value, F.lit(False)) for c in ("before", "after")]
    # Parsing is for images that hold the text at all, or an escaped character that may hide it.
    maybe = [F.contains(c, F.lit(value)) | F.contains(c, F.lit("\\u")) | F.contains(c, F.lit("\\/")) for c in (F.col("before"), F.col("after"))]
    return changelog.where((maybe[0] & has[0]) | (maybe[1] & has[1])).select("key").where("key IS NOT NULL").distinct()


def marker(keys: DataFrame, key: str, text_column: str | None = None, value: str = "") -> Callable[[DataFrame], DataFrame]:
    """A function that adds to a table whether each row goes, in ``_erased``.

    A row goes if its column ``key`` is among ``keys``, or if ``text_column`` contains ``value`` anywhere.
    """
    hits = keys.select(F.col("key").alias("_hit"))

    def mark(rows: DataFrame) -> DataFrame:
        gone = F.col("_hit").isNotNull()
        if text_column is not None:
            gone = gone | F.coalesce(F.contains(F.col(text_column), F.lit(value)), F.lit(False))
        return rows.join(hits, F.col(key) == F.col("_hit"), "left").withColumn(ERASED, gone).drop("_hit")

    return mark
