"""Periodic runs against a brute-force search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from ledgerline.llm import periodic_runs as P


def brute_force(words):
    """Every run: for each period, maximal stretches of words equal to the one a period later."""
    found = {}
    for q in range(1, len(words) // P.LEAST_PERIODS + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(P.LEAST_WORDS, P.LEAST_PERIODS * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_words(rng):
    kind = rng.randrange(4)
    if kind == 0:
        return rng.choices("ab", k=rng.randrange(120))
    words = rng.choices("abcdefgh" if kind == 1 else [f"w{i}" for i in range(200)], k=rng.randrange(1, 60))
    for _ in range(rng.randrange(1, 5)):
        a = rng.randrange(len(words))
        unit = words[a : a + rng.randrange(1, 40)]
        words[a:a] = (unit * 7)[: rng.randrange(1, 7 * len(unit) + 1)]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    texts = [made_up_words(rng) for _ in range(600)]
    texts += [["x"] * 500, ["x"] * 40 + ["y"] + ["x"] * 80, [], ["x"] * 5, ["x"] * 6, list("abcabcabcab"), list("abcabcabcabc")]
    joined = [None if i % 50 == 7 else rng.choice([" ", "\n", " \t"]).join(w) for i, w in enumerate(texts)]
    for words, text, (runs, n, left) in zip(texts, joined, P.text_runs(joined), strict=True):
        expected = brute_force(words) if text is not None else []
        assert [tuple(r.values()) for r in runs] == expected
        assert n == (len(words) if text is not None else 0)
        assert left == (None if text is None else collapsed(words, expected))


def test_transform_counts_mismatches_exactly():
    rng = np.random.default_rng(1)
    for size in (1, 2, 8, 64):
        blocks = rng.integers(0, 2, (50, size)).astype(np.uint64) * np.uint64(P.PRIME - 2)
        windows = np.concatenate([blocks, blocks], axis=1)
        windows[::2] = rng.integers(0, 2, (25, 2 * size)).astype(np.uint64) * np.uint64(P.PRIME - 2)
        expected = np.array([[(w[k : k + size] == b).all() for k in range(size)] for b, w in zip(blocks, windows, strict=True)])
        assert (P.zero_mismatches(blocks, windows) == expected).all()


def test_long_text_with_long_period():
    rng = random.Random(4)
    unit = [str(rng.randrange(10**6)) for _ in range(30_011)]
    words = ["start", *(unit * 5)[:130_000], "end", *["la"] * 100_000]
    [(runs, n, _)] = P.text_runs([" ".join(words)])
    assert [tuple(r.values()) for r in runs] == [(1, 130_000, 30_011), (130_002, 100_000, 1)]
    assert n == len(words)


def test_digest_of_a_table(spark):
    text = "a b\tc " + "no no no no no no no " + "x y x y x y x y z"
    rows = [(1, text, "r"), (2, None, "r"), (3, "", "r"), (3, "", "r")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    by_id = {r["doc_id"]: r.asDict() for r in P.run_digest(df).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert by_id[1] == {
        "doc_id": 1, "n_runs": 2, "start": 10, "length": 8, "period": 2, "exponent_milli": 4000,
        "runs_sha256": hashlib.sha256(b"3,7,1\n10,8,2\n").hexdigest(),
        "collapsed_sha256": hashlib.sha256(b"a b c no x y z").hexdigest(),
    }
    for i in (2, 3):
        assert by_id[i]["n_runs"] == 0 and by_id[i]["start"] is None and by_id[i]["exponent_milli"] is None
        assert by_id[i]["runs_sha256"] == by_id[i]["collapsed_sha256"] == empty
    kept = P.with_runs(df.withColumn("found", df.text)).where("doc_id = 1").first()
    assert kept["found"] == text and len(kept["runs"]) == 2
    assert P.run_digest(df.limit(0)).count() == 0
