"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of 200 bytes that also starts somewhere else is
removed. Sorting all suffixes of a corpus would show these strings, but few
suffixes can start one. The suffixes of a text are therefore taken in runs that
share their least gram (by hash): equal strings have equal least grams, so runs
whose gram occurs once drop out, and runs that are repeated as a whole are settled
at once. What is left is cut into shorter runs by a longer gram and tested again.
The last suffixes, at the borders of repeated passages, are sorted by the
deep-shallow method: multikey quicksort down to a shallow depth, then a blind trie
for each group with a longer common prefix. Equal prefixes of different tasks meet
by their digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus_table, saved, text_chunks
from ledgerline.llm.near_duplicates import mixed

LENGTH = 200
# Gram lengths of the first and second cut; longer grams make shorter runs.
GRAMS = (50, 184)
SHALLOW = 16

ROW = ["doc", "version"]
RUN = "doc long, version long, piece long, start long, n long, gram long, whole long, inner boolean"

_BASE = 0x100000001B3


def runs(pieces: list[bytes], gram: int) -> dict[str, np.ndarray]:
    """Runs of consecutive suffixes with the same least gram among their first 200 bytes.

    ``whole`` is a hash of all bytes that the run's strings cover; ``inner`` says
    that the gram occurs in them more than once, so a run may repeat itself.
    """
    length = np.array([len(p) for p in pieces])
    count = np.maximum(length - LENGTH + 1, 0)
    empty = np.zeros(0, np.int64)
    if not count.sum():
        return {"piece": empty, "start": empty, "n": empty, "gram": empty, "whole": empty, "inner": empty.astype(bool)}
    data = np.frombuffer(b"".join(pieces), np.uint8)
    powers = np.cumprod(np.full(len(data) + 1, _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])]
    grams = mixed((total[gram:] - total[:-gram]) * inverse[: len(data) - gram + 1])
    least, width, window = grams, 1, LENGTH - gram + 1
    while width < window:
        step = min(width, window - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    piece = np.repeat(np.arange(len(pieces)), count)
    first = np.cumsum(length) - length
    at = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + first[piece]
    value = least[at]
    cut = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (piece[1:] != piece[:-1])])
    last = np.r_[cut[1:], len(at)] - 1
    start, end = at[cut], at[last] + LENGTH
    # Places where a gram is the least of some 200 bytes. Equal ones are neighbours among these.
    edge = np.zeros(window - 1, np.uint64)
    most, width = np.r_[edge, least, edge], 1
    while width < window:
        step = min(width, window - width)
        most, width = np.maximum(most[:-step], most[step:]), width + step
    least_at = np.flatnonzero(most == grams)
    equal = np.r_[0, np.cumsum(grams[least_at][1:] == grams[least_at][:-1])]
    low, high = np.searchsorted(least_at, start), np.searchsorted(least_at, end - gram, side="right") - 1
    return {
        "piece": piece[cut],
        "start": start - first[piece[cut]],
        "n": last - cut + 1,
        "gram": value[cut].view(np.int64),
        "whole": mixed((total[end] - total[start]) * inverse[start]).view(np.int64),
        "inner": equal[high] > equal[low],
    }


class BlindTrie:
    """Suffixes of ``data`` by their first 200 bytes; only branching depths are stored."""

    def __init__(self, data: bytes):
        self.data = data
        self.root: list | tuple | None = None

    def insert(self, start: int) -> None:
        """Descend without comparing skipped bytes, compare with one leaf, then branch where they differ.

        A leaf is a list of equal suffixes, a branch a pair of depth and children by byte.
        """
        if self.root is None:
            self.root = [start]
            return
        data, node = self.data, self.root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(data[start + depth]) or next(iter(children.values()))
        own, other = data[start : start + LENGTH], data[node[0] : node[0] + LENGTH]
        if own == other:
            node.append(start)
            return
        common = LENGTH - ((int.from_bytes(own) ^ int.from_bytes(other)).bit_length() + 7) // 8
        node, above = self.root, None
        while isinstance(node, tuple) and node[0] < common:
            above, node = node, node[1][own[node[0]]]
        if isinstance(node, tuple) and node[0] == common:
            node[1][own[common]] = [start]
            return
        branch = (common, {other[common]: node, own[common]: [start]})
        if above is None:
            self.root = branch
        else:
            above[1][own[above[0]]] = branch

    def leaves(self) -> Iterator[list[int]]:
        """Groups of equal suffixes in order."""
        waiting = [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
            else:
                yield node


def sorted_suffixes(data: bytes, starts: np.ndarray) -> Iterator[list[int]]:
    """Suffixes in the order of their first 200 bytes, equal ones together."""
    if not len(starts):
        return
    view = np.frombuffer(data, np.uint8)
    groups = np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        # Quicksort by the next eight bytes, within the groups that are still tied.
        key = np.zeros(len(starts), np.uint64)
        for i in range(depth, depth + 8):
            key = key << np.uint64(8) | view[starts + i]
        order = np.lexsort((key, groups))
        starts, key, groups = starts[order], key[order], groups[order]
        groups = np.cumsum(np.r_[0, (key[1:] != key[:-1]) | (groups[1:] != groups[:-1])])
    ties = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(starts)]
    ordered = starts.tolist()
    for low, high in pairwise(ties):
        if high - low == 1:
            yield ordered[low:high]
        else:
            trie = BlindTrie(data)
            for start in ordered[low:high]:
                trie.insert(start)
            yield from trie.leaves()


def _cut(pieces: DataFrame, gram: int) -> DataFrame:
    """Runs of ``pieces (doc, version, piece, bytes)``; ``piece`` is the bytes' place in the document."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = batch["bytes"].tolist()
            for start, end in text_chunks(data):
                found = runs(data[start:end], gram)
                at = start + found.pop("piece")
                yield pd.DataFrame({c: batch[c].to_numpy()[at] for c in (*ROW, "piece")} | found)

    return pieces.select(*ROW, "piece", "bytes").mapInPandas(cut, RUN)


def _settled(found: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """``(repeated, open)`` runs. Of the runs that are repeated alike, one stays open if others share its gram."""
    found = saved(found, f"{job}-runs")
    grams = found.groupBy("gram").agg(
        F.count("*").alias("times"), F.min("whole").alias("a"), F.max("whole").alias("b"), F.max("inner").alias("any_inner")
    )
    grams = grams.where("times > 1 OR any_inner").select("gram", (F.expr("a <> b") | F.col("any_inner")).alias("differ"))
    shared = saved(found.join(grams, "gram"), f"{job}-shared")
    place = F.struct(*ROW, "piece", "start")
    alike = shared.where("differ").groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("one"))
    stays_open = (F.col("copies") == 1) | F.col("inner") | (F.col("one") == place)
    differing = shared.where("differ").join(alike, ["gram", "whole"]).select(
        *ROW, "piece", "start", "n", (F.col("copies") > 1).alias("repeated"), stays_open.alias("open")
    )
    differing = saved(differing, f"{job}-differing")
    alone = shared.where("NOT differ").select(*ROW, "piece", "start", "n")
    return alone.union(differing.where("repeated").drop("repeated", "open")), differing.where("open").drop("repeated", "open")


def _bytes_of(open_runs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The bytes covered by open runs, as pieces of their own."""
    wanted = open_runs.groupBy(*ROW, "piece").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    joined = pieces.join(wanted, [*ROW, "piece"]).select(*ROW, "piece", "bytes", F.explode("runs").alias("run"))
    return joined.select(
        *ROW,
        (F.col("piece") + F.col("run.start")).alias("piece"),
        F.substring("bytes", (F.col("run.start") + 1).cast("int"), (F.col("run.n") + (LENGTH - 1)).cast("int")).alias("bytes"),
    )


def _repeated_suffixes(pieces: DataFrame) -> DataFrame:
    """Sort the suffixes that are still open and return those with an equal one anywhere."""

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version, piece = (batch.column(i).to_numpy() for i in range(3))
            parts = batch.column(3).to_pylist()
            for low, high in text_chunks(parts):
                size = np.array([len(b) for b in parts[low:high]])
                first = np.cumsum(size) - size
                count = np.maximum(size - LENGTH + 1, 0)
                starts = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
                data = b"".join(parts[low:high])
                digests, ends, places = [], [0], []
                for equal in sorted_suffixes(data, starts):
                    digests.append(hashlib.blake2b(data[equal[0] : equal[0] + LENGTH], digest_size=16).digest())
                    places += equal
                    ends.append(len(places))
                place = np.array(places, np.int64)
                part = np.searchsorted(first, place, side="right") - 1
                own = low + part
                columns = [doc[own], version[own], piece[own] + place - first[part]]
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c)) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array(np.diff(ends)), *lists], ["digest", "n", *ROW, "start"]
                )

    groups = saved(
        pieces.select(*ROW, "piece", "bytes").mapInArrow(
            ordered, "digest binary, n long, doc array<long>, version array<long>, start array<long>"
        ),
        "sorted-suffixes",
    )
    repeated = groups.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1").select("digest")
    places = groups.join(repeated, "digest", "left_semi").select(F.explode(F.arrays_zip("doc", "version", "start")).alias("at"))
    return places.select("at.*", F.lit(1).cast("long").alias("n"))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest spans that cover the same bytes, in order; spans that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    return starts[first], ends[np.r_[first[1:], len(starts)] - 1]


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``(doc, version, spans)``: the byte spans to remove from each document that has any.

    ``spans`` has the lists ``start`` and ``end``, in order and without overlaps.
    """

    @F.pandas_udf("start array<long>, end array<long>")
    def fewest(starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([merged(*spans) for spans in zip(starts, ends)], columns=["start", "end"])

    pieces = _with_key(documents).select(*ROW, F.lit(0).cast("long").alias("piece"), F.encode("_text", "UTF-8").alias("bytes"))
    settled = []
    for number, gram in enumerate(GRAMS):
        repeated, left = _settled(_cut(pieces, gram), f"cut-{number}")
        settled.append(repeated.select(*ROW, (F.col("piece") + F.col("start")).alias("start"), "n"))
        pieces = saved(_bytes_of(left, pieces), f"open-{number}")
    settled.append(_repeated_suffixes(pieces).select(*ROW, "start", "n"))
    found = settled[0].union(settled[1]).union(settled[2])
    span = F.struct("start", (F.col("start") + F.col("n") + (LENGTH - 1)).alias("end"))
    # Merging leaves a few spans of thousands, so little is stored and sent to the texts.
    every = found.groupBy(*ROW).agg(F.collect_set(span).alias("every"))
    return saved(every.select(*ROW, fewest("every.start", "every.end").alias("spans")), "repeated-spans")


def _with_key(documents: DataFrame) -> DataFrame:
    """Add ``doc`` and ``version``, a key for id and text; equal rows share it and lose the same bytes."""
    text = F.coalesce("text", F.lit(""))
    return documents.withColumns({"_text": text, "doc": F.coalesce("doc_id", F.lit(0)), "version": F.xxhash64(text)})


def kept_bytes(text: bytes, spans) -> tuple[bytes, int]:
    """What is left of a text, and the number of separate removed runs."""
    kept, at, count = [], -1, 0
    for start, end in spans:
        if start > at:
            kept.append(text[max(at, 0) : start])
            count += 1
        at = max(at, end)
    return b"".join([*kept, text[max(at, 0) :]]), count


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document; null counts as empty."""
    documents = corpus_table(spark, tables_dir, "documents", "doc_id", "text")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cleaned(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for one, start, end in zip(text, starts, ends):
            data = one.encode("utf-8", "surrogatepass")
            kept, count = kept_bytes(data, [] if start is None else zip(start, end))
            rows.append((len(data), len(data) - len(kept), count, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = _with_key(documents).select("doc_id", "_text", *ROW).join(repeated_spans(documents), ROW, "left")
    return joined.select("doc_id", cleaned("_text", "spans.start", "spans.end").alias("found")).select("doc_id", "found.*")
