"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import ranked_search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scored(docs, items, best):
    """Every query against every document, by the formula alone."""
    held = [(d, Counter(terms(t))) for d, t in docs]
    held = [(d, c, sum(c.values())) for d, c in held if c]
    count, length = len(held), sum(n for _, _, n in held)
    out = []
    for item, text in items:
        scores = []
        for d, c, n in held:
            score, m = 0, 100 - 75 + 75 * n * count // length
            for t in terms(text):
                df = sum(t in other for _, other, _ in held)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:best])]
    return sorted(out)


def made_up_tables(documents):
    rng = random.Random(2)
    words = [f"Wort{i}" for i in range(80)] + ["ünï", "É", "the", "The", "x1"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(n):
        return "".join(w + rng.choice([" ", "-", "_", ".\n"]) for w in rng.choices(words, weights, k=n))

    docs = [(i, text(rng.randrange(40))) for i in range(documents)]
    docs += [(documents + i, docs[5][1]) for i in range(40)] + [(-1, None), (-2, ""), (-3, "...")]
    items = [(i, text(rng.randrange(1, 12))) for i in range(25)] + [(90, docs[5][1]), (91, None), (92, "unheard"), (93, "")]
    rng.shuffle(docs)
    return docs, items


@pytest.mark.parametrize("block_bytes", [700, R.BLOCK_BYTES])
def test_best_documents_equal_full_scoring(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(R, "BLOCK_BYTES", block_bytes)
    docs, items = made_up_tables(150)
    left = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc long, text string, score string").repartition(3)
    right = spark.createDataFrame([(i, t, 0) for i, t in items], "item long, text string, row int")
    assert sorted(map(tuple, R.best_documents(left, right).collect())) == scored(docs, items, R.BEST)


@pytest.mark.parametrize("leaf", [1, R.LEAF])
def test_search_of_one_shard(monkeypatch, leaf):
    monkeypatch.setattr(R, "LEAF", leaf)
    rng = np.random.default_rng(3)
    documents, lists = 4000, 6
    keys = np.flatnonzero(rng.random(documents * lists) < 0.4)
    impact = rng.integers(1, 50, len(keys))
    shard = R.Shard(documents, keys, impact)
    weights = rng.integers(1, 9, lists)
    scores = np.zeros(documents, np.int64)
    np.add.at(scores, keys % documents, impact * weights[keys // documents])
    expected = np.argsort(-scores, kind="stable")[:10]
    found = shard.search(np.arange(lists), weights, 10)
    assert found == [(int(scores[d]), int(d)) for d in expected]


def test_shards_hold_every_document_once(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(R, "SHARD_POSTINGS", 7)
    sizes = [0, 3, 20, 1, 1, 6, 7, 0, 2, 5, 5, 0]
    batches = [
        pa.RecordBatch.from_pydict({"doc": list(range(a, b)), "terms": pa.array([[0] * n for n in sizes[a:b]], pa.list_(pa.int32()))})
        for a, b in ((0, 5), (5, 5), (5, 12))
    ]
    shards = [s["doc"].to_pylist() for s in R._shards(iter(batches))]
    assert sum(shards, []) == list(range(12))
    assert all(len(s) == 1 or sum(sizes[d] for d in s) <= 7 for s in shards)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc long, text string")
    items = spark.createDataFrame([("q", "a"), ("q", "a")], "item string, text string")
    rows = R.best_documents(docs, items).collect()
    assert sorted((r["item"], r["rank"], str(r["doc"])) for r in rows) == sorted([("q", 1, "1"), ("q", 2, "1"), ("q", 3, "None")] * 2)
    assert R.best_documents(docs.limit(0), items).count() == 0
    assert R.best_documents(docs, items.limit(0)).count() == 0
