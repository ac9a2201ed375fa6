"""Runs of words that repeat with a fixed period, found by block convolution.

For every scale B = 1, 2, 4, ... the words are cut into blocks of B words. The sum of
squared differences between a block and each place B to 2B - 1 words further on is
computed for all places at once by a number-theoretic transform, which is exact modulo
a prime. Where two neighbouring blocks both find themselves again at one distance, that
distance is a seed; it is extended word by word as far as the words stay equal. A run
holds its period at least four times, so it always contains such a pair of blocks.

Only blocks whose every word comes again within 2B words are transformed. All other
blocks cannot lie in a run of that scale, so ordinary text costs little.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import text_chunks

# A run spans at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

# 15 * 2**27 + 1 is prime and 31 generates its units: transforms of up to 2**27 numbers.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
# Numbers that are transformed together.
TRANSFORMED = 1 << 20

FOUND = "runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string"


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(max(size // 2, 1), np.uint64)
    known = 1
    while known < len(powers):
        powers[known : 2 * known] = powers[:known] * np.uint64(pow(root, known, PRIME)) % PRIME
        known *= 2
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    total = rows.shape[1]
    size = total
    while size > 1:
        low, high = np.split(rows.reshape(len(rows), total // size, size), 2, axis=2)
        rows = np.concatenate([(low + high) % PRIME, (low + (PRIME - high)) * _roots(size, False) % PRIME], axis=2)
        size //= 2
    return rows.reshape(-1, total)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    """Undo ``_transform``."""
    total = rows.shape[1]
    size = 2
    while size <= total:
        low, high = np.split(rows.reshape(len(rows), total // size, size), 2, axis=2)
        high = high * _roots(size, True) % PRIME
        rows = np.concatenate([(low + high) % PRIME, (low + (PRIME - high)) % PRIME], axis=2)
        size *= 2
    return rows.reshape(-1, total) * np.uint64(pow(total, -1, PRIME)) % PRIME


def zero_mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where each block occurs in its window, which is twice as long: a row of B truth values per block."""
    size = blocks.shape[1]
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:, 0] = blocks[:, 0]
    reversed_blocks[:, size + 1 :] = blocks[:, :0:-1]
    products = _transform_back(_transform(reversed_blocks) * _transform(windows) % PRIME)[:, :size]
    sums = np.cumsum(np.pad(windows * windows % PRIME, ((0, 0), (1, 0))), axis=1)
    squares = (blocks * blocks % PRIME).sum(axis=1, keepdims=True) + sums[:, size : 2 * size] - sums[:, :size]
    return squares % PRIME == 2 * products % PRIME


def _seeds(words: np.ndarray, blocks: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First word and distance of each pair of neighbouring blocks that both come again at one distance."""
    step = max(TRANSFORMED // (2 * size), 2)
    for at in range(0, len(blocks) - 1, step - 1):
        part = blocks[at : at + step]
        first = part[:, None] * size
        found = zero_mismatches(words[first + np.arange(size)], words[first + np.arange(size, 3 * size)])
        pair, distance = np.nonzero(found[:-1] & found[1:] & (np.diff(part) == 1)[:, None])
        yield part[pair] * size, distance + size


def _equal_until(words: np.ndarray, start: int, distance: int, step: int) -> int:
    """Go on from ``start`` in steps of 1 or -1 while a word equals the one ``distance`` later; where that ends."""
    length = 32
    while True:
        at = start + step * np.arange(length)
        at = at[(at >= 0) & (at + distance < len(words))]
        differ = words[at] != words[at + distance]
        if differ.any():
            return start + step * int(differ.argmax())
        start, length = start + step * len(at), 2 * length


def find_runs(words: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of every run, by start and then by period.

    ``words`` are numbers below PRIME. The first and the last must occur nowhere else, and so
    must any other that no run may cross.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n, np.int64)  # from each word to its next occurrence
    again = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    runs = np.zeros((0, 3), np.int64)
    size, widest = 1, gap
    while LEAST_PERIODS * size <= n:
        near = widest < 2 * size
        beside = np.zeros(len(near) + 2, bool)
        beside[1:-1] = near
        blocks = np.flatnonzero(near & (beside[:-2] | beside[2:]))
        # A place that follows the last word equals nothing.
        padded = np.concatenate([words, np.full(3 * size, PRIME - 1, np.uint64)]) if len(blocks) else words
        found = [_extended(words, runs, size, *seeds) for seeds in _seeds(padded, blocks, size)]
        if found:
            runs = np.unique(np.concatenate([runs, *found]), axis=0)
        whole = len(widest) // 2 * 2
        widest = widest[:whole].reshape(-1, 2).max(axis=1)
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(words: np.ndarray, runs: np.ndarray, size: int, starts: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """The runs that the seeds lie in.

    A seed inside a run of a smaller scale repeats that run's period several times over
    and is left out; so are seeds that an earlier one has already reached.
    """
    reach = np.concatenate([[0], np.maximum.accumulate(runs[:, 0] + runs[:, 1])])
    covered = reach[np.searchsorted(runs[:, 0], starts, side="right")] >= starts + 2 * size + distances
    starts, distances = starts[~covered], distances[~covered]
    order = np.lexsort((starts, distances))
    found, reached = [], (0, 0)
    for start, distance in zip(starts[order].tolist(), distances[order].tolist(), strict=True):
        if reached[0] == distance and start < reached[1]:
            continue
        end = _equal_until(words, start, distance, 1)
        reached = (distance, end)
        first = _equal_until(words, start - 1, distance, -1) + 1 if end > start else start
        if end + distance - first >= max(LEAST_WORDS, LEAST_PERIODS * distance):
            found.append((first, end + distance - first, distance))
    return np.array(found, np.int64).reshape(-1, 3)


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, with a number of its own before each text and at the end; where each text begins."""
    numbers: defaultdict[bytes, int] = defaultdict(count(len(texts) + 1).__next__)
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    out = np.empty(starts[-1] + 1, np.uint64)
    for i, words in enumerate(texts):
        out[starts[i]] = i
        out[starts[i] + 1 : starts[i + 1]] = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    out[-1] = len(texts)
    return out, starts + 1


def text_runs(texts: list[str | None]) -> Iterator[tuple[list[dict[str, int]], int, str | None]]:
    """For each text its runs, its number of words, and what is left of it."""
    split = [(text or "").encode().split() for text in texts]
    words, starts = _numbered(split)
    runs = find_runs(words)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, (text, own) in enumerate(zip(texts, split, strict=True)):
        found = (runs[bounds[i] : bounds[i + 1]] - [starts[i], 0, 0]).tolist()
        if found:
            kept = np.ones(len(own), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            own_kept = [own[j] for j in np.flatnonzero(kept)]
        else:
            own_kept = own
        collapsed = None if text is None else b" ".join(own_kept).decode()
        yield [dict(zip(("start", "length", "period"), run, strict=True)) for run in found], len(own), collapsed


def with_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, ``n_words`` and ``collapsed`` for column ``text``.

    Words are what ASCII white space separates, numbered from 0. A run is a stretch of words
    with smallest period q (words q apart are equal) that no neighbouring word extends, at
    least LEAST_WORDS and LEAST_PERIODS * q words long; runs come by start, then period.
    ``collapsed`` keeps the first period of every run and all words outside of runs, joined
    by one space. A null text has no runs and stays null; an empty one stays empty. Other
    columns stay; earlier ones with these three names are replaced.
    """

    @F.pandas_udf(FOUND)
    def found(batch: pd.Series) -> pd.DataFrame:
        texts = [None if pd.isna(t) else t for t in batch]
        rows = [row for start, end in text_chunks(texts) for row in text_runs(texts[start:end])]
        return pd.DataFrame(rows, columns=["runs", "n_words", "collapsed"])

    added = ("runs", "n_words", "collapsed")
    rows = df.select(F.struct("*").alias("row"), found(F.col(text)).alias("found"))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in added]
    return rows.select(*kept, *(F.col("found")[c].alias(c) for c in added))


def run_digest(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One line per text: its longest run, and checksums of all runs and of the collapsed text."""
    rows = with_runs(df.select(key, text), text)
    longest = F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("by_length"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")
    )))
    rows = rows.withColumn("longest", F.get(longest, F.lit(0)))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("longest")[c].alias(c) for c in ("start", "length", "period")),
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"),
    )
