"""What a changelog tells about the past: versions of a row, time per status, missing changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.entities import Entity
from ledgerline.functions import json as J
from ledgerline.operators.changelog import standardize_changes
from ledgerline.operators.ranking import exact_percentiles, with_neighbours
from ledgerline.operators.state import arrival_order, state_columns

DELETED = "DELETED"
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 24 * MS_PER_HOUR


def _latest_at(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """One row per key and log position: the greatest by ``order``. Changes without a position count as one."""
    ordering = F.struct(*(o.alias(f"o{i}") for i, o in enumerate(order)))
    place = F.greatest("_lsn", F.lit(0)).alias("_place")
    return df.groupBy(key, place).agg(F.max_by(F.struct(*columns), ordering).alias("_w")).select("_w.*")


def versions(stored: DataFrame, new: DataFrame, entity: Entity) -> DataFrame:
    """Every version of every row, with the log positions between which it was valid.

    ``stored`` holds standard change rows of a changelog and ``new`` typed change rows of
    messages. Of several changes at one position the one that a merge would keep counts. A
    change without a position has no place among the others; it is left out unless its
    key has no other, and then the one that a merge would keep is the only version.
    ``changed_columns`` names the columns that differ from the version before.
    """
    key = entity.key
    columns = state_columns(entity)
    time = F.coalesce("ts_ms", F.lit(0))
    parts = [
        _latest_at(stored.where(F.col(key).isNotNull()), key, [F.col("_lsn"), time, F.col("ingested_at"), F.col("offset")], columns),
        _latest_at(new.where(F.col(key).isNotNull()), key, [F.col("_lsn"), time, *arrival_order()], columns),
    ]
    both = parts[0].withColumn("_new", F.lit(0)).unionByName(parts[1].withColumn("_new", F.lit(1)))
    rows = _latest_at(both, key, [F.col("_lsn"), time, F.col("_new")], columns)

    compared = [c for c in entity.member_names if c != key]
    rows = with_neighbours(rows, [key], ["_lsn"], [*compared, "_lsn"], ["_lsn"])
    placed = F.col("_lsn") > 0
    follows = F.coalesce(F.col("prev__lsn") > 0, F.lit(False))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in sorted(compared)
    )))
    return rows.where(placed | F.col("_is_last")).select(
        *entity.member_names, "_cdc_op", "ts_ms",
        F.col("_lsn").alias("valid_from_lsn"),
        F.col("next__lsn").alias("valid_to_lsn"),
        F.col("_is_last").alias("is_current"),
        "_is_deleted",
        F.when(follows, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def stage_times(history: DataFrame, key: str, status: str) -> DataFrame:
    """How long rows stay in each status before the next, per pair of statuses.

    Consecutive versions in one status are one stay. Deletion is a status of its own, and so
    is a missing one. The last stay of a row has no next and does not count. Times are
    those of the changes, so clocks that disagree can make them negative.
    """
    stage = F.when(F.col("_is_deleted"), F.lit(DELETED)).otherwise(F.col(status))
    rows = history.select(key, stage.alias("stage"), "ts_ms", "valid_from_lsn")
    rows = with_neighbours(rows, [key], ["valid_from_lsn"], ["stage"])
    stays = rows.where(F.col("_is_first") | ~F.col("stage").eqNullSafe(F.col("prev_stage")))
    stays = with_neighbours(
        stays.select(key, "stage", "ts_ms", "valid_from_lsn"), [key], ["valid_from_lsn"], ["stage", "ts_ms"]
    )
    moves = stays.where(~F.col("_is_first")).select(
        key, F.col("prev_stage").alias("from_stage"), F.col("stage").alias("to_stage"),
        ((F.col("ts_ms") - F.col("prev_ts_ms")) / MS_PER_HOUR).alias("hours"),
    )
    pair = ["from_stage", "to_stage"]
    counts = moves.groupBy(*pair).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"), F.count_distinct(key).cast("bigint").alias("orders")
    )
    times = exact_percentiles(moves, pair, "hours", {"median_hours": 0.5, "p90_hours": 0.9})
    times = times.withColumnsRenamed({c: f"_{c}" for c in pair})
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pair))
    return counts.join(times, same, "left").select(*pair, "transitions", "orders", "median_hours", "p90_hours")


def unrecorded_states(changelog: DataFrame, entity: Entity, state: list[str], optional: str) -> DataFrame:
    """Keys whose before images show a state that no after image recorded.

    That is the sign of a change lost on the way or rejected. ``state`` names the members that
    make up a state; before images that lack one are skipped. An after image
    without the member ``optional`` fits any value of it. Returns the key, the number of
    distinct unrecorded states and the least log position that shows one.
    """
    before, after = F.try_parse_json("before"), F.try_parse_json("after")
    rows = changelog.select("key", "cdc_lsn", "op", before.alias("b"), after.alias("a"))
    # Both images of a change go through one reading: a former state as deletes are read, a recorded one as upserts.
    image = F.explode(F.array(
        F.struct(F.lit("d").alias("op"), F.when(F.col("op").isin("u", "d"), F.col("b")).alias("image")),
        F.struct(F.lit("c").alias("op"), F.when(F.col("op").isin("r", "c", "u"), F.col("a")).alias("image")),
    ))
    rows = rows.select("key", "cdc_lsn", image.alias("i")).select("key", "cdc_lsn", "i.op", "i.image")
    rows = rows.withColumn("names", J.object_keys(F.col("image"))).where("names IS NOT NULL")
    former = F.col("op") == "d"
    whole = F.size(F.array_except(F.array(*map(F.lit, state)), "names")) == 0
    rows = entity.typed_values(rows.where(~former | whole), "image", "op", "_m_")
    rest = [c for c in state if c != optional]
    position = F.when(former & (F.col("cdc_lsn") > 0), F.col("cdc_lsn"))
    states = rows.groupBy("key", *state).agg(
        F.max(former).alias("former"), F.max(~former).alias("recorded"), F.min(position).alias("lsn"),
        F.max(~former & ~F.array_contains("names", optional)).alias("any"),
    )
    # One entry per distinct value of the optional member.
    groups = states.groupBy("key", *rest).agg(F.max("any").alias("any"), F.collect_list(F.struct("former", "recorded", "lsn")).alias("found"))
    lost = F.filter("found", lambda s: s["former"] & ~s["recorded"])
    return (
        groups.where(~F.col("any")).select(F.col("key").alias(entity.key), F.explode(lost).alias("s"))
        .groupBy(entity.key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("unrecorded_states"), F.min("s.lsn").alias("first_lsn"))
    )


def state_differences(changelog: DataFrame, entity: Entity, first: int, second: int, shown: str) -> DataFrame:
    """Keys whose live rows differ between two log positions, with the columns that changed.

    ``label`` is ``added``, ``removed`` or ``changed``; ``<shown>_a`` and ``<shown>_b`` hold that
    column at each position, NULL where the row is not live. Both states come from one pass over the changelog.
    """
    key = entity.key
    rows = standardize_changes(changelog, entity).where(F.col(key).isNotNull())
    ordering = F.struct("_lsn", "ts_ms", "ingested_at", "offset")
    values = [c for c in entity.member_names if c != key]
    row = F.struct(*values, "_is_deleted")

    def at(place: int) -> Column:
        return F.max_by(F.when(F.col("_lsn") <= place, row), F.when(F.col("_lsn") <= place, ordering))

    def live(side: str) -> Column:
        return F.coalesce(~F.col(f"{side}._is_deleted"), F.lit(False))

    pairs = rows.groupBy(key).agg(at(first).alias("a"), at(second).alias("b"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in sorted(values))))
    both = live("a") & live("b")
    label = (
        F.when(live("b") & ~live("a"), "added").when(live("a") & ~live("b"), "removed").when(both & (F.size(differing) > 0), "changed")
    )
    return pairs.where(label.isNotNull()).select(
        key, label.alias("label"),
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.when(live("a"), F.col(f"a.{shown}")).alias(f"{shown}_a"),
        F.when(live("b"), F.col(f"b.{shown}")).alias(f"{shown}_b"),
    )


def daily_totals(stored: DataFrame, new: DataFrame, entity: Entity, group: str, totals: dict[str, Column]) -> DataFrame:
    """Sums over the live rows of each ``group`` at the end of every UTC day with a change.

    ``stored`` and ``new`` are change rows as in :func:`versions`. A change counts from the day of its
    own time on, however late it arrived, and at each day's end the row that a merge of all changes up to then
    would keep counts. ``rows`` is the number of live rows, and ``totals`` maps further columns to what each row adds.

    A row's state adds its amounts on the day it begins and takes them back on the day it ends, so
    work follows the number of changes, not of rows times days.
    """
    key = entity.key
    day = F.date_from_unix_date(F.floor(F.coalesce("ts_ms", F.lit(0)) / MS_PER_DAY).cast("int"))
    amounts = {"rows": F.lit(1), **totals}
    value = F.struct(F.col(group), "_is_deleted", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in amounts.items()))
    place = [F.coalesce("_lsn", F.lit(0)).alias("lsn"), F.coalesce("ts_ms", F.lit(0)).alias("ts")]
    written = [F.col("ingested_at").alias("w0"), F.col("offset").cast("bigint").alias("w1")]
    arrived = [o.alias(f"a{i}") for i, o in enumerate(arrival_order())]
    # A new change beats a stored one at the same place; each kind has its own order of arrival.
    parts = [
        stored.select(key, day.alias("day"), value.alias("value"), F.struct(*place, F.lit(0).alias("new"), *written).alias("at")),
        new.select(key, day.alias("day"), value.alias("value"), F.struct(*place, F.lit(1).alias("new"), *arrived).alias("at")),
    ]
    daily = [
        p.where(F.col(key).isNotNull()).groupBy(key, "day").agg(F.max_by(F.struct("at.lsn", "at.ts", "at.new", "value"), "at").alias("w"))
        for p in parts
    ]
    # From here on a key has at most two rows a day. Stored rows of different days differ in time, so they never tie.
    daily = daily[0].unionByName(daily[1])
    order = F.struct("w.lsn", "w.ts", "w.new")
    daily = daily.groupBy(key, "day").agg(F.max_by("w", order).alias("w"))
    by_day = Window.partitionBy(key).orderBy("day")
    states = daily.withColumn("w", F.max_by("w", order).over(by_day)).select("day", F.lead("day").over(by_day).alias("until"), "w.value.*")
    states = states.where(~F.coalesce("_is_deleted", F.lit(False)))
    steps = F.explode(F.array(F.struct(F.col("day").alias("on"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("on"), F.lit(-1).alias("sign"))))
    moved = (
        states.select("*", steps.alias("step")).where("step.on IS NOT NULL")
        .groupBy(group, F.col("step.on").alias("day"))
        .agg(*(F.sum(F.col(name) * F.col("step.sign")).alias(name) for name in amounts))
    )
    # One row per day, numbered without gaps, so that days on which a group did not change can be filled in.
    days = daily.select("day").distinct().select(
        "day", F.row_number().over(Window.orderBy("day")).alias("number"), F.count(F.lit(1)).over(Window.partitionBy()).alias("last")
    )
    in_group = Window.partitionBy(group).orderBy("day")
    sums = moved.join(days, "day").select(
        group, *(F.sum(name).over(in_group).alias(name) for name in amounts),
        "number", F.coalesce(F.lead("number").over(in_group) - 1, F.col("last").cast("int")).alias("last"),
    )
    filled = sums.where("rows > 0").select(group, *amounts, F.explode(F.sequence("number", "last")).alias("number"))
    return filled.join(days.select("day", "number"), "number").select("day", group, *amounts)
