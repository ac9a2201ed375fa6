"""Secret scanning against plain Python. All credentials are random strings made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from ledgerline.llm import secret_scan

FORMS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
LEAST = {"assign": 12, "access": 18, "hex": 16}


def formed(text):
    found = []
    for place, (kind, pattern) in enumerate(FORMS.items()):
        for m in re.finditer(pattern, text or "", re.ASCII):
            if len(m[m.lastindex or 0]) >= LEAST[kind]:
                found.append((m.start(), place, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def greatest_entropy(value):
    n = secret_scan.WINDOW
    windows = [Counter(value[i : i + n]).values() for i in range(len(value) - n + 1)]
    return max(-sum(c / n * math.log2(c / n) for c in counts) for counts in windows)


def made_up_texts():
    rng = random.Random(5)
    parts = ["token", "SECRET", "api_key", "ApiKey", "passwd", ": ", "=", " = '", '"', "AKIA", "é𝔊", " ", "\n", "a", "0f", "Zz9", "deadbeef"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    key = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=40))
    many = " ".join(f"{rng.getrandbits(80):020x}" for _ in range(300))
    return [None, "", "secret: token: abcdefghijklmnop", f"ü {key} x", many, "0123456789abcdef" * 4000, *texts]


def test_spans_equal_plain_patterns_and_entropy(spark):
    texts = made_up_texts()
    # Columns named like the operator's own must survive.
    rows = [(i, text, f"r{i}", i) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, found string, row long")
    out = {r["doc_id"]: r for r in secret_scan.with_secrets(df).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        assert (out[i]["text"], out[i]["found"], out[i]["row"]) == (text, f"r{i}", i)
        spans = [tuple(s) for s in out[i]["secrets"]]
        assert [s for s in spans if s[0] in FORMS] == formed(text)
        expected = []
        for m in re.finditer(secret_scan.CANDIDATE, text or ""):
            kind = "random_hex" if re.fullmatch("[0-9A-Fa-f]+", m[0]) else "random"
            harmless = any(re.search(p, m[0]) for p in secret_scan.ALLOWED)
            if not harmless and greatest_entropy(m[0]) >= secret_scan.CLASSES[kind][1] - 1e-9:
                expected.append((kind, *m.span()))
        assert [s for s in spans if s[0] not in FORMS] == expected
    assert any(kind == "random" for kind, _, _ in out[3]["secrets"])


def test_harmless_strings_are_left_alone(spark):
    harmless = [
        "/usr/share/doc/packages/readme-2024", "internationalisation2024", "AVeryLongClassNameInSomeProgram",
        "123e4567-e89b-42d3-a456-426614174000", "a-" * 5000 + "end", "=" * 60,
    ]
    df = spark.createDataFrame([(t,) for t in harmless], "text string")
    assert all(not r["secrets"] for r in secret_scan.with_secrets(df).collect())
    flagged = secret_scan.with_secrets(df, allowed=()).collect()
    assert any(r["secrets"] for r in flagged)


def test_document_secrets_lists_spans(spark, tmp_path):
    secret = "f" * 7 + "0123456789"
    rows = [(1, f'é password: "{secret}"'), (2, None), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, *rest = secret_scan.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    listed = f"assign:2:{13 + len(secret)},hex:13:{13 + len(secret)}"
    assert (first["n_assign"], first["n_access"], first["n_hex"], first["spans"]) == (1, 0, 1, listed)
    assert first["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert [tuple(r)[1:4] + (r["spans"],) for r in rest] == [(0, 0, 0, "")] * 2


def test_empty_table(spark):
    assert secret_scan.with_secrets(spark.createDataFrame([], "text string")).count() == 0
