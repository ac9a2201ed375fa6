"""The best documents for each query text, found by best-first search over document intervals.

A posting list holds, for one term, the documents with the term and its impact in each.
Documents are indexed in shards that a task can hold. Every posting list has a sparse table
that names the greatest impact in any interval of documents at once; the sum of these over
a query's terms bounds what any document of the interval can score. The search opens the
interval with the highest bound, scores the document where one term has its greatest
impact, and cuts the interval there. It ends when no remaining interval can
change the best documents, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import corpus_table, saved

BEST = 10
# How far document length counts, in hundredths.
LENGTH_SHARE = 75
# Queries are taken in blocks of about so many bytes of text; each block is searched in one job.
BLOCK_BYTES = 8_000_000
# Postings of one shard, unless a single document has more.
SHARD_POSTINGS = 1 << 19
# Intervals of at most so many documents are scored whole.
LEAF = 256
# Parts in which the shards' answers to one query are merged first.
MERGED = 256

LETTERS = bytes(range(65, 91))
BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
TO_TERMS = bytes.maketrans(LETTERS + BREAKS, LETTERS.lower() + b" " * len(BREAKS))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(TO_TERMS).split()


def term_weight(documents: int, holding: int) -> int:
    """What a term held by so many of the documents is worth."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total_length: int) -> np.ndarray:
    """A term's share of a score before its weight: it grows with the term's count, less so in long documents."""
    damping = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // total_length
    return 1_000_000_000 * counts // (1000 * counts + 8 * damping)


class Shard:
    """Posting lists of some documents, in document order, with their sparse tables.

    ``keys`` are ``term * documents + document``, ascending, and ``impact`` belongs to them.
    """

    def __init__(self, documents: int, keys: np.ndarray, impact: np.ndarray):
        self.documents = documents
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], impact[order]
        # tables[k][i] is the place of the greatest impact among 2**k postings from i on, the first one if equal.
        self.tables = [np.arange(len(keys), dtype=np.int32)]
        longest = np.bincount(self.keys // documents).max(initial=0)
        while 2 ** len(self.tables) <= longest:
            half = 2 ** (len(self.tables) - 1)
            known = self.tables[-1]
            table = known.copy()
            later = known[half:]
            table[:-half] = np.where(self.impact[later] > self.impact[known[:-half]], later, known[:-half])
            self.tables.append(table)
        self.tables = np.stack(self.tables)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The place of the greatest impact in each range of postings; ranges must not be empty."""
        level = np.frexp(high - low)[1] - 1
        first, last = self.tables[level, low], self.tables[level, high - (1 << level)]
        return np.where(self.impact[last] > self.impact[first], last, first)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: int) -> list[tuple[int, int]]:
        """``(score, document)`` of the best documents, highest score first; equal ones in document order."""
        base = terms * self.documents
        found: list[tuple[int, int]] = []  # a heap of (score, -document), the worst on top
        waiting: list[tuple] = []  # a heap of intervals, the highest bound on top

        def keep(score: int, document: int) -> None:
            if len(found) < best:
                heapq.heappush(found, (score, -document))
            elif (score, -document) > found[0]:
                heapq.heapreplace(found, (score, -document))

        def add(first: int, end: int, low: np.ndarray, high: np.ndarray) -> None:
            """Put the documents from ``first`` up to ``end`` on the heap if they can still count."""
            held = np.flatnonzero(low < high)
            if not len(held):
                return
            places = self.greatest(low[held], high[held])
            parts = self.impact[places] * weights[held]
            bound = int(parts.sum())
            if bound > 0 and (len(found) < best or (bound, -first) > found[0]):
                at = int(self.keys[places[parts.argmax()]] % self.documents)
                heapq.heappush(waiting, (-bound, first, end, at, low, high))

        add(0, self.documents, np.searchsorted(self.keys, base), np.searchsorted(self.keys, base + self.documents))
        while waiting:
            bound, first, end, at, low, high = heapq.heappop(waiting)
            if len(found) == best and (-bound, -first) < found[0]:
                break
            if end - first <= LEAF:
                sizes = high - low
                places = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(end - first, np.int64)
                np.add.at(scores, self.keys[places] % self.documents - first, self.impact[places] * np.repeat(weights, sizes))
                order = np.argsort(-scores, kind="stable")[:best]
                for document in order[scores[order] > 0].tolist():
                    keep(int(scores[document]), first + document)
                continue
            cut = np.searchsorted(self.keys, base + at)
            held = (cut < high) & (self.keys[np.minimum(cut, len(self.keys) - 1)] == base + at)
            keep(int((self.impact[cut[held]] * weights[held]).sum()), at)
            add(first, at, low, cut)
            add(at + 1, end, cut + held, high)
        return [(score, -document) for score, document in sorted(found, reverse=True)]


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, and which of the vocabulary it holds how often."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                lengths.append(len(found))
                terms.append(list(known))
                counts.append(list(known.values()))
            columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "length", "terms", "counts"])

    schema = T.StructType([
        docs.schema["doc"], T.StructField("length", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.LongType())),
    ])
    return docs.mapInArrow(counted, schema)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The documents of a task in shards that fit into memory, each in the order of their keys."""
    held, size = [], 0
    for batch in batches:
        start = 0
        sizes = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, before + SHARD_POSTINGS - size, side="right")), start + (not held))
            if end > start:
                held.append(batch.slice(start, end - start))
                size += int(sizes[end - 1] - before)
            if end < len(batch):
                yield pa.Table.from_batches(held).sort_by("doc").combine_chunks()
                held, size = [], 0
            start = end
    if held:
        yield pa.Table.from_batches(held).sort_by("doc").combine_chunks()


def _search_block(docs: DataFrame, queries: pa.Table, item: T.StructField, best: int) -> DataFrame:
    """The best documents of every shard for each query of a block."""
    counted = [Counter(terms_of(text)) for text in queries["text"].to_pylist()]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for counts in counted for term in counts))}
    postings = saved(_postings(docs, vocabulary), "search-postings")
    totals = postings.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    documents, total_length = totals[0], totals[1] or 1
    # At most one row for each term of the block.
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    asked = []
    for counts in counted:
        terms = np.array([vocabulary[term] for term in counts], np.int64)
        weights = [n * term_weight(documents, holding.get(vocabulary[term], 0)) for term, n in counts.items()]
        asked.append((terms, np.array(weights, np.int64)))
    items = queries["item"].combine_chunks()

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches):
            terms = rows["terms"].combine_chunks()
            sizes = pc.list_value_length(terms).to_numpy(zero_copy_only=False)
            document = np.repeat(np.arange(len(rows)), sizes)
            keys = terms.flatten().to_numpy().astype(np.int64) * len(rows) + document
            impact = impacts(
                rows["counts"].combine_chunks().flatten().to_numpy(), rows["length"].to_numpy()[document], documents, total_length
            )
            shard = Shard(len(rows), keys, impact)
            found = [(i, d, s) for i, query in enumerate(asked) for s, d in shard.search(*query, best)]
            row, at, score = (pa.array([f[column] for f in found], pa.int64()) for column in range(3))
            yield pa.RecordBatch.from_arrays(
                [row, items.take(row), rows["doc"].combine_chunks().take(at), score], ["row", "item", "doc", "score"]
            )

    schema = T.StructType([T.StructField("row", T.LongType()), item, docs.schema["doc"], T.StructField("score", T.LongType())])
    return postings.mapInArrow(searched, schema)


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``item``, ``rank``, ``doc`` and ``score`` of the ``best`` documents for every query.

    ``docs`` has columns ``doc`` and ``text``, ``queries`` has ``item`` and ``text``; all others
    are ignored. Only documents with a score above 0 are returned; equal scores rank by ``doc``,
    null last. Each row of either table stands for itself, also if it is repeated. Null
    and empty texts match nothing and do not count as documents. The queries are taken to the
    driver in blocks of BLOCK_BYTES of text; the documents never are.
    """
    docs, queries = docs.select("doc", "text"), queries.select("item", "text").where("text IS NOT NULL")
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        taken = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        rows = _search_block(docs, taken, queries.schema["item"], best).withColumn("block", F.lit(block))
        found = rows if found is None else found.unionByName(rows)
    ranked = [F.desc("score"), F.asc_nulls_last("doc")]
    # However many shards there are, no task merges more than a small part of a query's answers.
    part = F.pmod(F.xxhash64("doc"), F.lit(MERGED))
    for place in (W.partitionBy("block", "row", part), W.partitionBy("block", "row")):
        found = found.withColumn("rank", F.row_number().over(place.orderBy(*ranked))).where(F.col("rank") <= best)
    return found.select("item", "rank", "doc", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text").withColumnRenamed("doc_id", "doc")
    items = corpus_table(spark, tables_dir, "benchmark", "item_id", "text").withColumnRenamed("item_id", "item")
    return best_documents(docs, items).withColumnsRenamed({"item": "item_id", "doc": "doc_id"})
