"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A text's shingles (five words each) carry weights that grow slowly with their
number. Every shingle is the source of random arrivals at a rate given by its
weight; each of a signature's registers keeps the shingle that arrives there
first. Two texts share a register with the probability Jaccard similarity of
their weighted shingles. Arrivals later than a text's latest register cannot
change anything, so a shingle's arrivals stop there.

Texts that agree on a whole band of registers are candidates. Groups of up to
SMALL_GROUP texts are compared completely, larger ones with one leader, the text that meets
most others. What is linked becomes one class. By then most copies have met.
All candidates that are still in different classes follow:
parity sketches of their shingle sets rule out the pairs that cannot be similar,
and every other pair is compared. So no candidate is left out, however large its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import corpus_table, saved, text_chunks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS = 4
REGISTERS = BANDS * ROWS
SMALL_GROUP = 16
# 64-bit words of a sketch. More of them rule out more pairs and never a similar one.
SKETCH_WORDS = 16
# Texts of one group that a task sets against as many others at a time.
BLOCK_TEXTS = 256

SHINGLE_SETS = "node long, weight long, shingles binary, size int, sketch array<long>"

_ODD = np.uint64(0x9E3779B97F4A7C15)
# Factor of the polynomial hashes of words, and its inverse modulo 2**64.
BASE = np.uint64(0x100000001B3)
INVERSE = np.uint64(pow(0x100000001B3, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, hash)`` of every shingle of five words between white space.

    A text of fewer words is one shingle, one without words has none.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    solid = data > 32
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(len(data), BASE, np.uint64))
    inverse = np.cumprod(np.full(len(data), INVERSE, np.uint64))
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)
    words = mixed((total[end - 1] - total[start - 1]) * inverse[start])
    text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), start, side="left")
    joined = words.copy()
    for n in range(1, SHINGLE_WORDS):
        same = text[n:] == text[:-n]
        joined[:-n] = joined[:-n] * _ODD + np.where(same, words[n:], np.uint64(0))
    first = np.r_[True, text[1:] != text[:-1]]
    whole = np.zeros(len(text), bool)
    whole[: len(text) - SHINGLE_WORDS + 1] = text[SHINGLE_WORDS - 1 :] == text[: len(text) - SHINGLE_WORDS + 1]
    kept = whole | first
    return text[kept], mixed(joined[kept])


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash registers of some texts: for each, the shingle that arrives first."""
    earliest = np.full(texts * REGISTERS, np.inf)
    kept = np.zeros(texts * REGISTERS, np.uint64)
    time, turn = np.zeros(len(shingle)), np.zeros(1, np.uint64)
    while len(shingle):
        turn += _ODD
        random = mixed(shingle + turn)
        time = time - np.log(((random >> np.uint64(11)) + np.uint64(1)).astype(np.float64) / 2**53) / weight
        register = text * REGISTERS + ((random & np.uint64(0x7FF)) * np.uint64(REGISTERS) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        kept[register[won]] = shingle[won]
        latest = earliest.reshape(texts, REGISTERS).max(axis=1)
        going = time < latest[text]
        text, shingle, weight, time = text[going], shingle[going], weight[going], time[going]
    return kept.reshape(texts, REGISTERS)


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Band hashes of every text; none for a text without words."""
    for batch in batches:
        texts = batch["text"].tolist()
        for start, end in text_chunks(texts):
            n = end - start
            owner, hashes = shingles(texts[start:end])
            cuts = np.searchsorted(owner, np.arange(n + 1))
            sets = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(cuts, cuts[1:])]
            owner = np.repeat(np.arange(n), [len(s) for s, _ in sets])
            weight = 1 + np.log(np.concatenate([c for _, c in sets]))
            registers = signatures(owner, np.concatenate([s for s, _ in sets]), weight, n)
            bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], n, axis=0)
            for row in range(ROWS):
                bands = mixed(bands * _ODD + registers[:, row::ROWS])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[start:end].astype("Int64"),
                "node": batch["node"].iloc[start:end],
                "bands": [b if len(s) else b[:0] for b, (s, _) in zip(bands.view(np.int64), sets)],
            })


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted distinct shingles of every text, 32 bits each, with their number and sketch."""
    for batch in batches:
        texts = batch["text"].tolist()
        for start, end in text_chunks(texts):
            owner, hashes = shingles(texts[start:end])
            cuts = np.searchsorted(owner, np.arange(end - start + 1))
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            sets = [np.unique(short[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pd.DataFrame({
                "node": batch["node"].iloc[start:end],
                "weight": batch["weight"].iloc[start:end],
                "shingles": [s.tobytes() for s in sets],
                "size": [len(s) for s in sets],
                "sketch": [sketch(s) for s in sets],
            })


def sketch(shingle_set: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit.

    A shingle that only one of two sets holds changes one bit, so the sketches
    differ in at most as many bits as the sets differ in shingles.
    """
    bits = SKETCH_WORDS * 64
    return np.packbits((np.bincount(shingle_set % np.uint32(bits), minlength=bits) & 1).astype(np.uint8)).view(np.int64)


@F.pandas_udf(T.BooleanType())
def similar(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two shingle sets have a Jaccard similarity of at least 0.8."""

    def test(a: bytes, b: bytes) -> bool:
        if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
            return False
        both = np.sort(np.concatenate([np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return common >= SIMILARITY * (len(both) - common)

    return pd.Series([test(x, y) for x, y in zip(a, b)], dtype=bool)


def connected(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for all linked nodes but the roots, the least node of each component.

    Large-star and small-star steps by turns: all larger neighbours of a node,
    then all smaller ones, are linked to its least neighbour. It ends when every node has
    one root that has none itself. Stars, which most components are, need one turn.
    """
    edges = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    edges = edges.where("node <> root").distinct()
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("to"))
        edges = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("to").alias("root"))
        least = edges.groupBy("node").agg(F.min("root").alias("to"))
        edges = edges.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("to").alias("root")), F.struct(F.col("root").alias("node"), F.col("to").alias("root"))
        )).alias("edge")).select("edge.*").where("node <> root").distinct()
        edges = saved(edges, "class-links")
        ends = edges.select("node", F.lit(1).alias("roots"), F.lit(0).alias("leaves")).union(edges.select("root", F.lit(0), F.lit(1)))
        ends = ends.groupBy("node").agg(F.sum("roots").alias("roots"), F.max("leaves").alias("leaves"))
        if ends.where("roots > 1 OR roots = 1 AND leaves = 1").isEmpty():
            return edges


def classes(documents: DataFrame) -> DataFrame:
    """``(doc_id, node, class_node, class_id)`` for every row of ``documents``.

    ``node`` is a hash of the text, so equal texts share it; ``class_id`` is the
    least ``doc_id`` in the class. Null and empty texts are copies of each other
    and similar to nothing else.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("node"))
    described = saved(
        rows.mapInPandas(_described, "doc_id long, node long, bands array<long>"), "described-texts"
    )
    links = _links(described, rows)
    nodes = described.select("doc_id", "node").join(links.withColumnRenamed("root", "class_node"), "node", "left")
    nodes = nodes.withColumn("class_node", F.coalesce("class_node", "node"))
    least = nodes.groupBy("class_node").agg(F.min("doc_id").alias("class_id"))
    return nodes.join(least, "class_node")


def _links(described: DataFrame, texts: DataFrame) -> DataFrame:
    grouped = described.groupBy("node").agg(F.any_value("bands").alias("bands"))
    members = grouped.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    groups = saved(members.join(shared, "band"), "band-groups")
    # Texts that meet many others are the most likely centres of a group of copies.
    centre = groups.groupBy("node").agg(F.sum("size").alias("weight"))
    sets = texts.join(centre, "node").groupBy("node").agg(F.any_value("text").alias("text"), F.max("weight").alias("weight"))
    sets = saved(sets.mapInPandas(_shingle_sets, SHINGLE_SETS), "shingle-sets")
    groups = saved(groups.select("band", "node").join(sets.select("node", "weight"), "node"), "weighted-groups")
    tried = saved(_pairs(groups), "compared-texts")
    links = connected(_similar_pairs(tried, sets))
    rest = saved(_possible_pairs(groups, sets, links).join(tried, ["node", "root"], "left_anti"), "possible-pairs")
    # One pair for each text and foreign class, the most alike, mostly settles the others.
    either = rest.select("node", "root", "apart", F.explode(F.array(
        F.struct(F.col("node").alias("text"), F.col("root_class").alias("class")),
        F.struct(F.col("root").alias("text"), F.col("node_class").alias("class")),
    )).alias("side"))
    best = either.groupBy("side").agg(F.min(F.struct("apart", "node", "root")).alias("pair"))
    best = saved(best.select("pair.node", "pair.root").distinct(), "closest-pairs")
    links = _extended(links, _similar_pairs(best, sets))
    rest = _in_different_classes(rest.select("node", "root").join(best, ["node", "root"], "left_anti"), links)
    return _extended(links, _similar_pairs(rest, sets))


def _extended(links: DataFrame, found: DataFrame) -> DataFrame:
    return links if found.isEmpty() else connected(links.union(found))


def _similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(node, root)`` whose shingle sets are similar."""
    one = sets.select("node", F.col("shingles").alias("own"))
    other = sets.select(F.col("node").alias("root"), F.col("shingles").alias("led"))
    return saved(pairs.join(one, "node").join(other, "root").where(similar("own", "led")).select("node", "root"), "similar-texts")


def _in_different_classes(pairs: DataFrame, links: DataFrame) -> DataFrame:
    one = links.select("node", F.col("root").alias("_one"))
    other = links.select(F.col("node").alias("root"), F.col("root").alias("_other"))
    placed = pairs.join(one, "node", "left").join(other, "root", "left")
    return placed.where(F.coalesce("_one", "node") != F.coalesce("_other", "root")).select("node", "root")


def _possible_pairs(groups: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, root, node_class, root_class, apart)``: candidates of different classes that may be similar.

    In each band, the texts outside its largest class are set against all texts.
    A group is cut into blocks, and every pair of blocks is a task's work of its own.
    Sets of a and b shingles with similarity s differ in (a + b)(1 - s) / (1 + s)
    shingles; sketches that differ in more bits rule a pair out.
    """
    placed = groups.join(links, "node", "left").select("band", "node", F.coalesce("root", "node").alias("class"))
    in_class = placed.groupBy("band", "class").agg(F.count("*").alias("n"))
    mixed_bands = in_class.groupBy("band").agg(
        F.count("*").alias("classes"), F.sum("n").alias("texts"), F.max(F.struct("n", "class"))["class"].alias("main")
    )
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS).cast("int")
    mixed_bands = mixed_bands.where("classes > 1").select("band", "main", blocks.alias("blocks"))
    placed = placed.join(mixed_bands, "band").join(sets.select("node", "size", "sketch"), "node")
    placed = saved(placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "open-texts")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    a = placed.where("class <> main").select("band", F.col("block").alias("row"), every.alias("column"), F.struct("node", "class", "size", "sketch").alias("a"))
    b = placed.select("band", every.alias("row"), F.col("block").alias("column"), "main", F.struct("node", "class", "size", "sketch").alias("b"))
    apart = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    # The small addition keeps rounding from ruling out a pair at the very limit.
    most = (F.col("a.size") + F.col("b.size")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    once = (F.col("b.class") == F.col("main")) | (F.col("a.node") < F.col("b.node"))
    joined = a.withColumnsRenamed({"band": "_band", "row": "_row", "column": "_column"}).join(
        b,
        (F.col("_band") == F.col("band")) & (F.col("_row") == F.col("row")) & (F.col("_column") == F.col("column"))
        & (F.col("a.class") != F.col("b.class")) & once & (apart <= most),
    )
    low, high = F.least("a.node", "b.node"), F.greatest("a.node", "b.node")
    swapped = F.col("a.node") < F.col("b.node")
    return joined.select(
        high.alias("node"), low.alias("root"),
        F.when(swapped, F.col("b.class")).otherwise(F.col("a.class")).alias("node_class"),
        F.when(swapped, F.col("a.class")).otherwise(F.col("b.class")).alias("root_class"),
        apart.alias("apart"),
    ).distinct()


def _pairs(groups: DataFrame) -> DataFrame:
    """``(node, root)`` to compare first: all pairs of a small group, and a large one's texts with its leader."""
    sizes = groups.groupBy("band").agg(F.count("*").alias("size"), F.max_by("node", F.struct("weight", "node")).alias("leader"))
    open_ = groups.join(sizes, "band")
    small = open_.where(F.col("size") <= SMALL_GROUP).groupBy("band").agg(F.collect_set("node").alias("nodes"))
    small = small.select("nodes", F.explode("nodes").alias("node")).select("node", F.explode("nodes").alias("root"))
    large = open_.where(F.col("size") > SMALL_GROUP).select("node", F.col("leader").alias("root"))
    pair = [F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")]
    return small.union(large).where("node <> root").select(*pair).distinct()


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the least ``doc_id`` of its class of near-duplicates."""
    return classes(corpus_table(spark, tables_dir, "documents", "doc_id", "text")).select("doc_id", "class_id")


def one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each class, all columns kept: the one with the least ``doc_id``."""
    found = classes(documents.select("doc_id", "text"))
    first = found.groupBy("class_node").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))), "node")).alias("kept"))
    first = saved(first.select(F.col("kept.*")).toDF("_kept_id", "_kept_node"), "kept-documents")
    node = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    own = F.coalesce(documents["doc_id"], F.lit(-(1 << 63)))
    kept = documents.join(first, (own == first["_kept_id"]) & (node == first["_kept_node"]), "left_semi")
    rows = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))
    if rows.groupBy("doc_id", "node").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])
