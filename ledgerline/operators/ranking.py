"""Order statistics without putting a whole group on one task.

``with_global_rank`` numbers rows in a total order with a range-partitioned
sort: each sorted partition counts its rows, a tiny table of per-partition
offsets (one row per partition, so its size is bounded by the partition
count) is broadcast back, and a row's rank is its partition's offset plus
its position inside the partition. A group holding a third of all rows is
split across many sorted partitions like any other data.

Exact percentiles, neighbouring rows and running maxima work on the blocks of such a
sort: each block is scanned alone, and one row per block carries over what the next needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "_rank") -> DataFrame:
    """Add a 0-based rank in the total order ``order`` (ties broken arbitrarily).

    The sorted rows are checkpointed to the cluster's checkpoint folder, so
    the partition layout the ranks refer to is fixed before it is read twice.
    """
    sorted_rows = (
        df.orderBy(*order)
        .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_start")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, F.col("_start") + local)
        .drop("_pid", "_mid", "_start")
    )


def with_start(df: DataFrame, order: list[Column], weight: str) -> DataFrame:
    """Add ``_start``: the sum of ``weight`` over all earlier rows in the total order ``order``."""
    rows = _in_blocks(df, order)
    earlier = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_block").agg(F.sum(weight).alias("_sum"))
    blocks = sums.select(
        "_block", F.sum("_sum").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
    )
    inside = F.coalesce(F.sum(weight).over(earlier), F.lit(0))
    return (
        rows.withColumn("_inside", inside)
        .join(F.broadcast(blocks), "_block")
        .withColumn("_start", F.col("_inside") + F.coalesce(F.col("_before"), F.lit(0)))
        .drop("_block", "_inside", "_before")
    )


def exact_percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, percentiles: dict[str, float]
) -> DataFrame:
    """Exact percentiles per group with linear interpolation between closest ranks.

    For ``n`` non-null values the percentile ``p`` sits at 0-based rank
    ``p * (n - 1)`` of the sorted values, as NumPy's default method. Returns
    one row per group with one column per entry of ``percentiles``.

    Equal values are counted first and the counts are ranked, so neither a large
    group nor a very common value fills one task.
    """
    counted = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    placed = with_start(counted, [F.col(c) for c in (*group_cols, value_col)], "_n")
    groups = placed.groupBy(*(F.col(c).alias(f"_of_{c}") for c in group_cols)).agg(
        F.min("_start").alias("_first"), (F.sum("_n") - 1).alias("_last")
    )
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols))
    rank = F.col("_start") - F.col("_first")

    def at(place: Column) -> Column:
        return F.max(F.when((rank <= place) & (place < rank + F.col("_n")), F.col(value_col)))

    found = {}
    for name, p in percentiles.items():
        place = F.col("_last").cast("double") * F.lit(p)
        found[f"_low_{name}"], found[f"_high_{name}"] = at(F.floor(place)), at(F.ceil(place))
        found[f"_share_{name}"] = F.max(place - F.floor(place))
    rows = placed.join(groups, same).groupBy(*group_cols).agg(*(c.alias(name) for name, c in found.items()))
    low, high, share = ((lambda name, part=part: F.col(f"_{part}_{name}")) for part in ("low", "high", "share"))
    return rows.select(*group_cols, *((low(n) + (high(n) - low(n)) * share(n)).alias(n) for n in percentiles))


def _in_blocks(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows dealt to blocks that follow each other in a total order, in column ``_block``.

    The rows are checkpointed, so that every later step sees the same blocks.
    """
    return df.orderBy(*order).withColumn("_block", F.spark_partition_id()).checkpoint()


def with_neighbours(
    df: DataFrame, group_cols: list[str], order_cols: list[str], previous: list[str], following: list[str] = ()
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: values on the row before and after in the same group.

    They are NULL on a group's first and last row; ``_is_first`` and ``_is_last`` tell these.
    Neighbours are found within blocks of the sorted rows; only the first and the last row
    of each block are compared across blocks, so a large group is spread over tasks.
    """
    order = [F.col(c) for c in (*group_cols, *order_cols)]
    rows = _in_blocks(df, order)
    near = Window.partitionBy("_block", *group_cols).orderBy(*order_cols)
    group, place = F.struct(*group_cols), F.struct(*order)
    rows = rows.withColumns({
        "_before": F.lag(F.struct(F.lit(True).alias("found"), *previous)).over(near),
        "_after": F.lead(F.struct(F.lit(True).alias("found"), *following)).over(near),
    })
    edges = rows.groupBy("_block").agg(
        F.max_by(F.struct(group.alias("group"), F.struct(F.lit(True).alias("found"), *previous).alias("row")), place).alias("last"),
        F.min_by(F.struct(group.alias("group"), F.struct(F.lit(True).alias("found"), *following).alias("row")), place).alias("first"),
    )
    # One row for each block.
    blocks = Window.orderBy("_block")
    edges = edges.select("_block", F.lag("last").over(blocks).alias("_left"), F.lead("first").over(blocks).alias("_right"))
    rows = rows.join(F.broadcast(edges), "_block").withColumns({
        "_before": F.coalesce("_before", F.when(F.col("_left.group").eqNullSafe(group), F.col("_left.row"))),
        "_after": F.coalesce("_after", F.when(F.col("_right.group").eqNullSafe(group), F.col("_right.row"))),
    })
    return rows.select(
        *df.columns,
        *(F.col("_before")[c].alias(f"prev_{c}") for c in previous),
        *(F.col("_after")[c].alias(f"next_{c}") for c in following),
        F.col("_before").isNull().alias("_is_first"),
        F.col("_after").isNull().alias("_is_last"),
    )


def with_running_max(df: DataFrame, group_cols: list[str], order_cols: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` on earlier rows of the same group, NULL on the first.

    Each block of the sorted rows is scanned alone. A group reaches into a block from
    the one before only if it is that one's last, so one row for each block carries all that is needed.
    """
    order = [F.col(c) for c in (*group_cols, *order_cols)]
    rows = _in_blocks(df, order)
    group = F.struct(*group_cols)
    earlier = Window.partitionBy("_block", *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(value).over(earlier))
    sums = rows.groupBy("_block", group.alias("_group")).agg(F.max(value).alias("_most"))
    sums = sums.groupBy("_block").agg(F.max(F.struct("_group", "_most")).alias("_end"))
    over_blocks = Window.partitionBy("_end._group").orderBy("_block")
    sums = sums.withColumn("_so_far", F.max("_end._most").over(over_blocks))
    carried = sums.select(
        "_block", F.lag(F.struct(F.col("_end._group").alias("group"), F.col("_so_far").alias("most"))).over(Window.orderBy("_block")).alias("_left")
    )
    rows = rows.join(F.broadcast(carried), "_block")
    outside = F.when(F.col("_left.group").eqNullSafe(group), F.col("_left.most"))
    return rows.withColumn(name, F.greatest("_inside", outside)).select(*df.columns, name)
