"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests. Rows include nulls, empty and repeated texts.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    fingerprints,
    html_extraction,
    language_id,
    near_duplicates,
    privacy,
    repeated_passages,
    sentencepiece_codec,
    toxicity,
    url_filter,
)

DOCUMENTS = "doc_id long, text string"


def words(rng: random.Random, n: int, size: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def as_text(rows):
    return sorted(tuple(map(str, row)) for row in rows)


def test_pieces_round_trip_and_stream(spark, tmp_path):
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
    encoder = sentencepiece_codec.StreamingEncoder(sentencepiece_codec.load_vocabulary(model))
    texts = ["Hello  world\n\tünïcode ▁ 𝔊 ", " ", "a" * 3000, "", "tab\there"]
    for text in texts:
        assert encoder.decode(encoder.encode(text)) == text or text == ""
    for segment in ("international", "ünïcode", "xqzt"):
        assert encoder._searched(segment) == encoder.encode(segment).tobytes()
    folder = table(spark, tmp_path, "documents", [(1, None), (2, ""), *enumerate(texts, 3)], DOCUMENTS)
    rows = {r["doc_id"]: r for r in sentencepiece_codec.document_pieces(spark, folder).collect()}
    assert rows[1]["ids"] is None and rows[2]["ids"] == [] and all(r["exact"] for r in rows.values())


def test_streaming_search_finds_the_best_score():
    pieces = {" ": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "ba": -3.3, "aba": -4.9, "bb": -6.0}
    vocabulary = sentencepiece_codec.Vocabulary({p: 300 + i for i, p in enumerate(pieces)}, pieces, list(range(256)))
    encoder = sentencepiece_codec.StreamingEncoder(vocabulary)
    names = {300 + i: p for i, p in enumerate(pieces)}
    rng = random.Random(1)
    for _ in range(50):
        text = " " + "".join(rng.choice("ab") for _ in range(60))
        best = [0.0] + [-1e9] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[end - n] + pieces.get(text[end - n : end], -1e9) for n in range(1, min(3, end) + 1))
        ids = [i for run in encoder.search(text) for i in run]
        assert "".join(names[i] for i in ids) == text
        assert sum(pieces[names[i]] for i in ids) == pytest.approx(best[-1])


def test_fingerprints(spark, tmp_path):
    rng = random.Random(2)
    long = [words(rng, 900) for _ in range(3)]
    folder = table(spark, tmp_path, "documents", [(5, long[0]), (6, long[1]), (9, long[1]), (11, None), (12, "one two")], DOCUMENTS)
    rows = {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, folder).collect()}
    edited = long[0][: len(long[0]) - len(long[0]) // 2] + long[1][: len(long[0]) // 2]
    assert rows[5]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[6]["near_next"] == 1.0 and rows[5]["near_next"] < 0.2
    assert rows[5]["near_edited"] == pytest.approx(1 / 3, abs=0.15)
    assert rows[11]["fingerprint"] == "" and rows[11]["n_chars"] == 0


def test_page_text(spark, tmp_path):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Menu</a></nav>"
        "<article><h1>Head&amp;line {0}</h1><p><b>First  line {0}<br><p>Second</p></article>"
        "<div class='comments'><p>Reader {0}</p></div><footer>Foot {0}</footer>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(12)] + [(50, None, None), (51, "x", "")]
    folder = table(spark, tmp_path, "pages", rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_extraction.page_texts(spark, folder).collect()}
    assert texts[3].startswith("Head&line 3\nFirst line 3") and "Reader" not in texts[3] and "Foot" not in texts[3]
    assert texts[50] == texts[51] == ""


def test_url_rules_and_cascade(spark):
    universe = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = universe.where("substr(key, -1) = '7'")
    cascade = url_filter.build_cascade(listed, universe)
    wrong = universe.where(cascade.contains(spark, F.col("key")) != F.expr("substr(key, -1) = '7'"))
    assert wrong.count() == 0
    urls = ["http://A.example.org/es/1", "http://b.org/x", "http://b.org", "http://bets.example.net/", None, "nothing"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    blocked = spark.createDataFrame([("bets.example.net",)], "key string")
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(frame, list(url_filter.RULES), blocked).collect()}
    assert found[urls[0]] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[urls[1]][2:] == ("org/", "allow") and found[urls[2]][2:] == (None, "allow")
    assert found[urls[3]][3] == "block" and found[None] == ("", "", None, "allow")


def test_decontamination_equals_brute_force(spark, tmp_path):
    rng = random.Random(4)
    items = [(i, words(rng, rng.choice([1, 4, 10, 25]), 300)) for i in range(12)] + [(90, None), (91, ". ,")]
    rows = [(i, words(rng, 60, 300) + " " + (items[i % 12][1] if i % 3 else "").upper() + " Ü!" + words(rng, 20, 300)) for i in range(40)]
    rows += [(None, items[3][1]), (7, rows[7][1]), (99, None), (100, "")]
    folder = table(spark, tmp_path, "documents", rows, DOCUMENTS)
    table(spark, tmp_path, "benchmark", items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = []
    for doc_id, text in rows:
        own, hit, found = split.findall((text or "").translate(lower)), set(), set()
        for item, other in items:
            its = split.findall((other or "").translate(lower))
            size = min(10, len(its))
            windows = {tuple(its[i : i + size]) for i in range(len(its) - size + 1)} if its else set()
            for i in range(len(own)):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    got = [tuple(r)[:6] for r in decontamination.document_contamination(spark, folder).collect()]
    assert as_text(got) == as_text(want)


def test_near_duplicate_classes(spark):
    rng = random.Random(5)
    base = words(rng, 300).split()
    copies = []
    for i in range(40):
        copy = list(base)
        copy[rng.randrange(300)] = f"edit{i}"
        copies.append((100 + i, " ".join(copy)))
    rows = [(1, " ".join(base)), *copies, (2, words(rng, 300)), (3, words(rng, 3)), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(frame).collect()}
    assert {found[100 + i] for i in range(40)} == {1} and (found[2], found[3], found[4], found[5]) == (2, 3, 4, 4)
    kept = near_duplicates.one_of_each(frame.union(frame).withColumn("node", F.lit("clash")))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4]


def test_similar_texts_that_meet_only_in_a_large_group_are_linked(spark):
    rng = random.Random(15)
    common, rows = words(rng, 150), []
    for pair in range(30):
        own = words(rng, 45)
        rows += [(2 * pair + i, f"{common} {own} {words(rng, 5)}") for i in range(2)]
    texts = spark.createDataFrame(rows, "node long, text string")
    links = near_duplicates._links(texts.select(F.col("node").alias("doc_id"), "node", F.array(F.lit(1)).cast("array<long>").alias("bands")), texts)
    assert sorted(map(tuple, links.collect())) == [(2 * pair + 1, 2 * pair) for pair in range(30)]


def test_toxicity_on_held_out_texts(spark, tmp_path):
    rng = random.Random(6)
    bad = ["nastyword", "vileword", "meanword"]
    texts = [words(rng, 80, 200) + (" " + " ".join(rng.choices(bad, k=3)) if i % 8 == 0 else "") for i in range(1200)]
    folder = table(spark, tmp_path, "documents", [*enumerate(texts), (5000, None), (5001, "")], DOCUMENTS)
    table(spark, tmp_path, "labels", [(i, int(i % 8 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(spark, folder).collect()
    judged = [(r["predicted"], int(r["doc_id"] % 8 == 0)) for r in rows if r["held_out"] and r["doc_id"] < 5000]
    assert judged and sum(a == b for a, b in judged) >= 0.97 * len(judged)
    assert all(r["predicted"] == 0 for r in rows if r["doc_id"] >= 5000)


def test_language_on_held_out_texts(spark, tmp_path):
    rng = random.Random(7)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["shr", "ong", "eld"], "cc": ["ñu", "éz", "lló"]}
    say = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, say(lang, 30), lang) for i in range(300) for lang in [list(sounds)[i % 3]]]
    rows += [(900, None, "aa"), (901, "12 !", None), (902, say("aa", 40) + " " + say("bb", 20), None)]
    folder = table(spark, tmp_path, "documents", rows, DOCUMENTS + ", lang string")
    found = {r["doc_id"]: r for r in language_id.document_languages(spark, folder).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:300])
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert found[902]["lang_pred"] == "aa" and sorted(found[902]["languages"]) == ["aa", "bb"]


def test_merged_spans_cover_the_same_bytes():
    starts, ends = repeated_passages.merged(np.array([9, 0, 2, 5, 20]), np.array([12, 4, 3, 9, 21]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5, 20], [4, 12, 21])


def test_repeated_passages_equal_brute_force(spark, tmp_path):
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcde fgh") for _ in range(n))
    shared = noise(300)
    rows = [(1, "a" * 900), (2, noise(90) + shared + noise(90)), (3, shared[20:280]), (4, None), (5, ""), (6, noise(40) + "abcdefghij" * 22)]
    rows += [(7, "é" * 150), (7, "é" * 101), (None, shared), (8, shared), (8, shared)]
    rows += [(50 + i, noise(rng.randrange(50)) + shared[rng.randrange(60) : rng.randrange(250, 300)] + noise(80)) for i in range(40)]
    folder = table(spark, tmp_path, "documents", rows, DOCUMENTS)
    data = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    times = Counter(b[i : i + 200] for _, b in data for i in range(len(b) - 199))
    want = []
    for doc_id, b in data:
        gone = {j for i in range(len(b) - 199) if times[b[i : i + 200]] > 1 for j in range(i, i + 200)}
        kept = bytes(x for i, x in enumerate(b) if i not in gone)
        want.append((doc_id, len(b), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    assert as_text(repeated_passages.without_repeats(spark, folder).collect()) == as_text(want)


def test_identifiers_equal_the_plain_patterns():
    text = "a@b.co_x@y.zz 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111, +1 (215) 555-8778 ü me@host x..@a-b.c.d"
    spans = privacy.identifiers(text)
    mails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [s for s in spans if s[0] == "email"] == mails
    assert [text[a:b] for k, a, b in spans if k == "ip"] == ["1.2.3.4", "5.6.7.8"]
    assert Counter(k for k, _, _ in spans) == {"email": 3, "ip": 2, "card": 1, "phone": 1}


def test_revealing_terms(spark):
    rng = random.Random(9)
    other = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n))
    rows = [(i, f"{other(9)} bluefalcon x@mail.example {other(9)}") for i in range(12)] + [(50 + i, other(30)) for i in range(12)]
    frame = spark.createDataFrame([*rows, (99, None)], DOCUMENTS)
    assert [r["term"] for r in privacy.revealing_terms(frame).collect()] == ["bluefalcon"]
    texts = {r["doc_id"]: r["text"] for r in privacy.without_personal_data(frame).collect()}
    assert "bluefalcon" not in texts[3] and "[email]" in texts[3] and texts[50] == dict(rows)[50] and texts[99] is None


def test_copies_of_a_passage_hide_no_revealing_term(spark):
    """The names and addresses are made up for the test."""
    rng = random.Random(16)
    other = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n))
    rows = [(i, f"{other(9)} bluefalcon x@mail.example {other(9)}") for i in range(9)]
    rows += [(100 + i, rows[0][1]) for i in range(300)]
    assert "bluefalcon" in {r["term"] for r in privacy.revealing_terms(spark.createDataFrame(rows, DOCUMENTS)).collect()}


def test_terms_far_from_the_identifier_and_short_terms_are_revealing(spark):
    """The names and addresses are made up for the test."""
    rng = random.Random(17)
    other = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n))
    rows = [(i, f"{other(9)} x@mail.example {other(30)} bluefalcon {other(9)} bluefalcon {other(9)} kim") for i in range(6)]
    assert {r["term"] for r in privacy.revealing_terms(spark.createDataFrame(rows, DOCUMENTS)).collect()} >= {"bluefalcon", "kim"}


def test_articles_stay_on_a_host_of_mostly_equal_pages(spark, tmp_path):
    page = "<body><div><p>{}</p></div><section><p>Page {}</p></section></body>"
    rows = [(i, f"http://a.example/{i}", page.format("Not found" if i < 19 else "A real article", i)) for i in range(20)]
    folder = table(spark, tmp_path, "pages", rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_extraction.page_texts(spark, folder).collect()}
    assert texts[19] == "A real article\nPage 19" and texts[3] == "Page 3"


def test_near_matches_equal_brute_force(spark, tmp_path):
    rng = random.Random(18)
    items = [(i, words(rng, rng.choice([2, 9, 10, 25]), 300).split()) for i in range(12)]
    rows = []
    for i in range(60):
        copy = list(items[i % 12][1])
        for at in rng.sample(range(len(copy)), rng.choice([1, 2])):
            copy[at] = "changed"
        rows.append((i, words(rng, 20, 300).split() + copy + words(rng, 20, 300).split()))
    folder = table(spark, tmp_path, "documents", [(i, " ".join(t)) for i, t in rows], DOCUMENTS)
    table(spark, tmp_path, "benchmark", [(i, " ".join(t)) for i, t in items], "item_id long, text string")

    def near(own, item):
        size = min(10, len(item))
        for shift in range(-len(item), len(own)):
            same = [0 <= shift + k < len(own) and own[shift + k] == w for k, w in enumerate(item)]
            if any(sum(same[k : k + size]) >= min(8, size) for k in range(len(item) - size + 1)):
                return True
        return False

    want = {i: sorted(str(k) for k, item in items if near(own, item)) for i, own in rows}
    got = {r["doc_id"]: sorted(r["near_items"]) for r in decontamination.document_contamination(spark, folder).collect()}
    assert got == want and any(want.values())


def test_common_words_survive_a_common_address(spark):
    """The address is made up for the test. Most texts name it, so common words meet it often."""
    rng = random.Random(21)
    common = ["the", "and", "to", "write", "contract"]
    rows = []
    for i in range(28):
        own = [*rng.sample(common, 4), *(f"w{''.join(rng.choices('abcdefgh', k=6))}" for _ in range(12))]
        rng.shuffle(own)
        rows.append((i, " ".join(own) + (" office@site.example" if i < 20 else " bye")))
    frame = spark.createDataFrame(rows, DOCUMENTS)
    assert not {r["term"] for r in privacy.revealing_terms(frame).collect()} & set(common)


def test_terms_next_to_many_identifiers():
    """The addresses are made up for the test."""
    text = " ".join(f"kim{'' if i % 3 else '@'}a{i}.example kim" for i in range(200))
    found = privacy.all_spans(text, {"kim"})
    taken = [(s, e) for k, s, e in found if k != privacy.TERM]
    expected = [m.span() for m in re.finditer(r"\bkim\b", text) if not any(s < m.end() and m.start() < e for s, e in taken)]
    assert [(s, e) for k, s, e in found if k == privacy.TERM] == expected


def test_stages_take_columns_of_any_name(spark, tmp_path):
    rows = [(i, words(random.Random(i % 3), 40), "r", i, i) for i in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, terms string, _doc int, _id int")
    for name in ("_hit_doc", "_hit_version", "_kept_id", "_kept_node", "node", "version", "term"):
        frame = frame.withColumn(name, F.lit("x"))
    table(spark, tmp_path, "benchmark", [(1, rows[0][1])], "item_id long, text string")
    for stage in (near_duplicates.one_of_each, lambda d: decontamination.without_benchmark(spark, d, str(tmp_path)), privacy.without_personal_data):
        none = stage(frame.limit(0))
        assert none.count() == 0 and set(none.columns) == set(frame.columns)
    kept = near_duplicates.one_of_each(frame)
    assert sorted(r["_id"] for r in kept.collect()) == [0, 1, 2]
    assert sorted(r["_doc"] for r in decontamination.without_benchmark(spark, kept, str(tmp_path)).collect()) == [1, 2]
    assert sorted(r["terms"] for r in privacy.without_personal_data(frame).collect()) == ["r"] * 6


def test_toxic_words_within_unspaced_text_count(spark):
    """A script without spaces, made up from a block of characters; one word marks the toxic texts."""
    rng = random.Random(31)
    letters = [chr(0x4E00 + i) for i in range(300)]
    text = lambda n: "".join(rng.choices(letters, k=n))
    toxic = [(text(40) + "毒毒言" + text(5), True) for _ in range(60)]
    frame = spark.createDataFrame([*toxic, *((text(50), False) for _ in range(300))], "text string, toxic boolean")
    model = toxicity.fit(frame, 0.1)
    clean, marked = model.scores([text(60), text(60) + "毒毒言" + text(9)])
    assert marked > 0.5 > clean
