"""The next row of a large table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values in the next row by ``key``; the last row's next is the first.

    Rows are dealt to ranges of the key of about equal size. The first row of each
    range is also sent to the range before it, so each range finds all its next
    rows alone and every row is shuffled once. Rows with equal keys (null comes
    first) follow each other in the order of the given columns.
    """
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    split = df.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10_000)).first()[0] if ranges > 1 else []
    starts = sorted(set(split or []))
    # The number of range starts at or below the key; null goes to the first range.
    place = F.size(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col(key))) if starts else F.lit(0)
    place = F.coalesce(F.when(F.col(key).isNotNull(), place), F.lit(0))
    firsts = df.select(key, place.alias("_range")).groupBy("_range").agg(
        F.min(key).alias("first"), F.max(F.col(key).isNull()).alias("null_first")
    )
    # One row per range reaches the driver.
    found = sorted((r["_range"], r["null_first"], r["first"]) for r in firsts.collect())
    if not found:
        return df.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    before = {found[(i + 1) % len(found)]: found[i][0] for i in range(len(found))}
    also = F.lit(None).cast("int")
    for (_, null_first, first), to in before.items():
        is_first = F.col(key).isNull() if null_first else F.col(key) == F.lit(first)
        also = F.when(is_first, F.lit(to)).otherwise(also)
    lent = F.struct(also.alias("_range"), F.lit(True).alias("lent"))
    own = F.struct(place.alias("_range"), F.lit(False).alias("lent"))
    sent = df.select("*", F.explode(F.when(also.isNotNull(), F.array(own, lent)).otherwise(F.array(own))).alias("_at"))
    order = W.partitionBy("_at._range").orderBy("_at.lent", F.col(key).asc_nulls_first(), *columns)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return sent.select("*", *following).where("NOT _at.lent").drop("_at")
