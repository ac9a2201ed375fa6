"""Where a pipeline keeps its tables: changelog, quarantine and state per entity.

Layout under one root folder::

    bronze/<entity>/_batch=<batch>/_partition_date=<day>/part-*.parquet
    quarantine/_batch=<batch>/quarantine_date=<day>/part-*.json
    silver/<entity>/merges=<first>-<last>/part-*.parquet
    clocks/_batch=<batch>/part-*.parquet

A batch that is run again replaces its whole changelog and quarantine output,
on whatever day it runs, and never doubles rows; other batches are untouched.

State is stored as a few tables, each with the winning rows of a range of merges. The
oldest is a whole state; a batch adds one small table with its own winners, whatever the
size of the state. Readers lay the newer tables over the oldest. When there are many,
the newest are merged into one, as long as they are not much smaller than the next
older one; large tables are thus rewritten rarely. A table counts once Spark has marked its write
as complete, so no reader sees a half-written batch. One writer at a time may change a root. On a
table format with ``MERGE`` (Delta, Iceberg) the state write becomes a merge; plain
Parquet is used here because it needs no extra libraries.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.entities import ENTITIES, Entity
from ledgerline.operators.changelog import ARRIVAL, CHANGELOG_COLUMNS, CHANGELOG_SCHEMA
from ledgerline.operators.erasure import ERASED
from ledgerline.operators.state import active, merge_changes, overlay
from ledgerline.sources.tables import QUARANTINE_SCHEMA

BATCH = "_batch"
MERGES = "merges"
# What an erasure reports for each day.
ERASURE_SCHEMA = "day date, rows_before bigint, rows_erased bigint"
# Tables of a state that readers lay over each other before the newest are merged ...
MOST_TABLES = 8
# ... with each older one that is at most so many times as large as the newer ones together.
SIZE_RATIO = 4


@dataclass(frozen=True)
class StateTable:
    """A stored table with the winners of the merges ``first`` to ``last``."""

    first: int
    last: int
    path: str


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object (metadata calls only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a file system pattern, in one listing call."""
    fs, p = _fs(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(p) or [])


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema)


class Lakehouse:
    """The tables of one pipeline under ``root``.

    ``base_changelogs`` maps an entity to an existing changelog (a DataFrame
    with the changelog columns) that precedes this pipeline's own appends;
    reads of the changelog return both.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_changelogs: dict[str, DataFrame] | None = None,
        entities: dict[str, Entity] = ENTITIES,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_changelogs = dict(base_changelogs or {})
        self.entities = entities
        # State tables that this object wrote, and those of them that newer ones have replaced.
        self._written: dict[str, list[StateTable]] = {}
        self._replaced: dict[str, list[StateTable]] = {}

    # -- paths ------------------------------------------------------------------

    def changelog_path(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def state_path(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    # -- batches --------------------------------------------------------------------

    def batch_clock(self, batch: int | str, clock: Column) -> Column:
        """The time of a batch's first attempt, which every later attempt reuses."""
        path = f"{self.root}/clocks/{BATCH}={batch}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            first = self.spark.range(1).select(F.unix_micros(clock.cast("timestamp")).alias("micros"))
            first.write.mode("overwrite").parquet(path)
        return F.timestamp_micros(F.lit(self.spark.read.parquet(path).first()["micros"]))

    @contextmanager
    def saved(self, rows: DataFrame, *folders: str) -> Iterator[DataFrame]:
        """``rows`` computed once and kept in shared storage while the block runs.

        Rows with equal values in the columns ``folders`` lie together and are read alone.
        """
        path = f"{self.root}/work/{uuid.uuid4().hex}"
        try:
            rows.write.partitionBy(*folders).parquet(path)
            yield self.spark.read.schema(rows.schema).parquet(path)
        finally:
            fs, p = _fs(self.spark, path)
            fs.delete(p, True)

    # -- changelog (Bronze) -------------------------------------------------------

    def append_changelog(self, entity: str, rows: DataFrame, batch: int | str) -> None:
        """Append changelog rows for one batch, partitioned by ingestion date.

        Duplicates are kept. Running the same batch again replaces its own
        rows only. Extra columns widen the stored schema.
        """
        path = f"{self.changelog_path(entity)}/{BATCH}={batch}"
        rows.write.mode("overwrite").partitionBy("_partition_date").parquet(path)

    def appended_changelog(self, entity: str) -> DataFrame | None:
        path = self.changelog_path(entity)
        if not path_exists(self.spark, path):
            return None
        return (
            self.spark.read.option("mergeSchema", "true")
            .parquet(path)
            .drop(BATCH)
        )

    def changelog(self, entity: str, with_arrival: bool = False) -> DataFrame:
        """The whole changelog of an entity: existing rows plus this pipeline's appends.

        A changelog that does not exist reads as zero rows with the declared
        schema. Columns added by later appends read as null on older rows. The
        arrival of appended records is left out unless asked for.
        """
        parts = []
        base = self.base_changelogs.get(entity)
        if base is not None:
            parts.append(base)
        appended = self.appended_changelog(entity)
        if appended is not None:
            parts.append(appended)
        if not parts:
            return empty_frame(self.spark, CHANGELOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        extra = [c for c in out.columns if c not in CHANGELOG_COLUMNS and (c != ARRIVAL or with_arrival)]
        return out.select(*CHANGELOG_COLUMNS, *extra)

    # -- quarantine ------------------------------------------------------------------

    def write_quarantine(self, rows: DataFrame, batch: int | str) -> None:
        """Store rejected messages as JSON lines grouped by UTC day; nulls written explicitly."""
        (
            rows.withColumn("quarantine_date", F.to_date("quarantined_at"))
            .write.mode("overwrite")
            .option("ignoreNullFields", "false")
            .partitionBy("quarantine_date")
            .json(f"{self.quarantine_path}/{BATCH}={batch}")
        )

    def quarantine(self) -> DataFrame:
        if not path_exists(self.spark, self.quarantine_path):
            return empty_frame(self.spark, QUARANTINE_SCHEMA)
        return self._stored_quarantine().select(*[f.name for f in QUARANTINE_SCHEMA.fields])

    def _stored_quarantine(self) -> DataFrame:
        reader = self.spark.read.schema(QUARANTINE_SCHEMA).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        return reader.json(self.quarantine_path)

    # -- erasure -------------------------------------------------------------------------

    def erase_changelog(self, entity: str, mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Erase the changelog rows that ``mark`` marks (see ``operators.erasure``).

        Returns each day's rows before and the rows erased. Only this pipeline's own appends are changed.
        """
        path = self.changelog_path(entity)
        if not path_exists(self.spark, path):
            return empty_frame(self.spark, ERASURE_SCHEMA)
        return self._erase(path, "parquet", "_partition_date", self.spark.read.option("mergeSchema", "true").parquet(path), mark)

    def erase_quarantine(self, mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Like ``erase_changelog``, for stored rejects."""
        if not path_exists(self.spark, self.quarantine_path):
            return empty_frame(self.spark, ERASURE_SCHEMA)
        return self._erase(self.quarantine_path, "json", "quarantine_date", self._stored_quarantine(), mark)

    def erase_state(self, entity: str, mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Like ``erase_changelog``, for the current state, which has no days.

        Replaced state tables that this object wrote are removed; no reader may still use them.
        """
        with self.saved(mark(self.state(entity))) as rows:
            counts = rows.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(ERASED).alias("rows_erased")).first()
            if counts["rows_erased"]:
                self.write_state(entity, rows.where(~F.col(ERASED)))
                self.remove_replaced(entity)
        found = [(None, *counts)] if counts["rows_before"] else []
        return self.spark.createDataFrame(found, ERASURE_SCHEMA)

    def _erase(self, path: str, file_format: str, day: str, stored: DataFrame, mark: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Write the folders that hold marked rows anew without them; others stay as they are."""
        folder = [BATCH, day]
        counts = mark(stored).groupBy(*folder).agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(ERASED).alias("rows_erased"))
        # One row per folder.
        folders = counts.collect()
        touched = [f for f in folders if f["rows_erased"]]
        if touched:
            listed = self.spark.createDataFrame([(f[BATCH], f[day]) for f in touched], stored.select(*folder).schema)
            near = F.col(BATCH).isin(sorted({f[BATCH] for f in touched})) & F.col(day).isin(sorted({f[day] for f in touched}))
            rest = mark(stored.where(near).join(listed, folder, "left_semi")).where(~F.col(ERASED)).select(*stored.columns)
            with self.saved(rest) as kept:
                writer = kept.write.format(file_format).mode("overwrite").option("ignoreNullFields", "false")
                writer.option("partitionOverwriteMode", "dynamic").partitionBy(*folder).save(path)
                # Folders of which nothing is left are in no row just written.
                for f in touched:
                    if f["rows_erased"] == f["rows_before"]:
                        none = kept.drop(*folder).limit(0).write.format(file_format).mode("overwrite")
                        none.save(f"{path}/{BATCH}={f[BATCH]}/{day}={f[day]}")
        days = self.spark.createDataFrame([(f[day], f["rows_before"], f["rows_erased"]) for f in folders], ERASURE_SCHEMA)
        return days.groupBy("day").agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_erased").alias("rows_erased"))

    # -- state (Silver) ----------------------------------------------------------------

    def state_tables(self, entity: str) -> list[StateTable]:
        """The stored tables that make up the current state, oldest first."""
        found = []
        for mark in matching_paths(self.spark, f"{self.state_path(entity)}/{MERGES}=*/_SUCCESS"):
            path = mark.rsplit("/", 1)[0]
            first, last = map(int, path.rsplit("=", 1)[1].split("-"))
            found.append(StateTable(first, last, path))
        current: list[StateTable] = []
        for table in sorted(found, key=lambda t: (t.first, -t.last)):
            if not current or table.first > current[-1].last:
                current.append(table)
        return current

    def has_state(self, entity: str) -> bool:
        return bool(self.state_tables(entity))

    def _next_merge(self, entity: str) -> int:
        """A number no earlier write has used, complete or not."""
        folders = matching_paths(self.spark, f"{self.state_path(entity)}/{MERGES}=*")
        return 1 + max((int(f.rsplit("-", 1)[1]) for f in folders), default=-1)

    def _write_table(self, entity: str, rows: DataFrame, first: int, last: int) -> None:
        """Store rows as the winners of a range of merges; they replace the tables of that range."""
        table = StateTable(first, last, f"{self.state_path(entity)}/{MERGES}={first}-{last}")
        schema = self.entities[entity].state_schema()
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.parquet(table.path)
        written = self._written.get(entity, [])
        replaced = [t for t in written if first <= t.first and t.last <= last]
        self._written[entity] = [*(t for t in written if t not in replaced), table]
        if replaced:
            # Readers may still hold the tables just replaced, so only those replaced earlier go.
            self.remove_replaced(entity)
            self._replaced[entity] = replaced

    def remove_replaced(self, entity: str) -> None:
        """Remove replaced state tables that this object wrote; no reader may still use them."""
        for table in self._replaced.pop(entity, []):
            fs, p = _fs(self.spark, table.path)
            fs.delete(p, True)

    def write_state(self, entity: str, state: DataFrame) -> None:
        """Replace the whole stored state."""
        self._write_table(entity, state, 0, self._next_merge(entity))

    def merge_state(self, entity: str, changes: DataFrame, synced_at: Column | None = None) -> None:
        """Merge typed change rows into the stored state (see ``merge_changes``).

        Only the winners among ``changes`` are written.
        """
        merge = self._next_merge(entity)
        # The first table must begin at 0, as a whole state does.
        first = merge if self.has_state(entity) else 0
        self._write_table(entity, merge_changes(None, changes, self.entities[entity], synced_at), first, merge)
        tables = self.state_tables(entity)
        if len(tables) > MOST_TABLES:
            self._merge_newest(entity, tables)

    def _merge_newest(self, entity: str, tables: list[StateTable]) -> None:
        sizes = [self._bytes(t.path) for t in tables]
        start = len(tables) - 2
        while start > 0 and sizes[start - 1] <= SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        self._write_table(entity, self._overlaid(entity, tables[start:]), tables[start].first, tables[-1].last)

    def _bytes(self, path: str) -> int:
        fs, p = _fs(self.spark, path)
        return fs.getContentSummary(p).getLength()

    def _overlaid(self, entity: str, tables: list[StateTable]) -> DataFrame:
        reader = self.spark.read.schema(self.entities[entity].state_schema())
        oldest, *newer = [reader.parquet(t.path) for t in tables]
        return overlay(oldest, newer, self.entities[entity])

    def state(self, entity: str, include_deleted: bool = True) -> DataFrame:
        """The current state; no rows where none is stored."""
        tables = self.state_tables(entity)
        if tables:
            df = self._overlaid(entity, tables)
        else:
            df = empty_frame(self.spark, self.entities[entity].state_schema())
        return df if include_deleted else active(df)


def read_state_files(
    spark: SparkSession, location: str, entity: Entity, include_deleted: bool = False
) -> DataFrame:
    """Read a state table from ``location``, falling back to plain Parquet files.

    Tries, in order: the versioned state layout; ``<location>/<entity>.parquet``;
    any ``*.parquet`` files below ``location``. Missing state reads as zero
    rows with the state schema. The tombstone filter applies on every path.
    """
    schema = entity.state_schema()
    lake = Lakehouse(spark, location)
    df = None
    if lake.has_state(entity.name):
        df = lake.state(entity.name)
    elif path_exists(spark, f"{location.rstrip('/')}/{entity.name}.parquet"):
        df = spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{entity.name}.parquet")
    elif path_exists(spark, location):
        try:
            df = (
                spark.read.schema(schema)
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet")
                .parquet(location)
            )
        except Exception as exc:  # no Parquet files at all
            if "UNABLE_TO_INFER_SCHEMA" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
                raise
            df = None
    if df is None:
        df = empty_frame(spark, schema)
    df = df.select(*[f.name for f in schema.fields])
    return df if include_deleted else active(df)


def clock_literal(ts: str) -> Column:
    """A fixed run clock from ISO text, interpreted in UTC."""
    return F.to_timestamp(F.lit(ts))
