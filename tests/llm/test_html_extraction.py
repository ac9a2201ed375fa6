"""Wrapper induction on small invented hosts, and markup that is broken on purpose for the test."""

from __future__ import annotations

import time

import pytest

from ledgerline.llm import html_extraction

SCHEMA = "page_id long, url string, html string, host string, template string"


def extracted(spark, folder, rows):
    """Texts by page id; the table has further columns named like those that the operator makes."""
    spark.createDataFrame([(*r, "other", "other") for r in rows], SCHEMA).write.parquet(f"{folder}/pages.parquet")
    return {r["page_id"]: r["text"] for r in html_extraction.page_texts(spark, str(folder)).collect()}


def test_repeated_texts_without_telling_names_go(spark, tmp_path):
    page = "<body><div><p>All rights reserved</p></div><div><p>Story {0}</p>{1}<p>Sign up today</p></div><ul><li>Imprint</li></ul></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i, "<div><p>Aside</p></div>" * (i % 2))) for i in range(9)]
    rows += [(20 + i, f"http://two.example/{i}", page.format(i, "")) for i in range(2)]
    rows += [(30, "http://one.example/", page.format(0, "")), (31, None, None), (32, "http://a.example/", "")]
    texts = extracted(spark, tmp_path, rows)
    assert texts[0] == "Story 0" and texts[3] == "Story 3\nAside"
    assert texts[20] == "Story 0" and texts[21] == "Story 1"
    assert texts[30] == "All rights reserved\nStory 0\nSign up today\nImprint"
    assert texts[31] == texts[32] == ""


def test_copies_of_a_page_keep_their_text(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", "<body><div><p>One story</p></div></body>") for i in range(30)]
    assert set(extracted(spark, tmp_path, rows).values()) == {"One story"}


def test_empty_table(spark, tmp_path):
    assert extracted(spark, tmp_path, []) == {}


@pytest.mark.parametrize(
    "page, text",
    [
        ("<body class='right-sidebar'><div class='content no-sidebar'><p>Text</p></div></body>", "Text"),
        ("<div class='right-sidebar'>Links</div><p>Text</p>", "Text"),
        ("<p>Text</p><label>Name</label><button>Send</button><select><option>One</select>", "Text"),
        ("<p title='a > b'>x &amp; y</p><p alt=it's>z</p>", "x & y\nz"),
        ("a < b and c <d", "a < b and c <d"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep\nafter"),
    ],
)
def test_markup(page, text):
    assert html_extraction.main_text(page) == text


def test_broken_markup_takes_time_in_proportion():
    begin = time.perf_counter()
    for page in ("<a " * 200_000, "<!" * 200_000, "<ul>" * 20_000 + "</div>" * 200_000, "<a x=\"" * 100_000):
        html_extraction.main_text(page)
    assert time.perf_counter() - begin < 20


def test_tree_matching_equals_plain_recursion():
    def plain(a, b):
        if a[0] != b[0]:
            return 0
        best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
        for i, x in enumerate(a[1]):
            for j, y in enumerate(b[1]):
                best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + plain(x, y))
        return best[-1][-1] + 1

    pages = ["<div><ul></ul><ol></ol><div><ul></ul></div></div>", "<div><ol></ol><ul></ul><div></div></div><ul></ul>", "<div><div><ul></ul></div><ul></ul></div>", ""]
    shapes = [html_extraction.parse(p).shape for p in pages]
    for a in shapes:
        for b in shapes:
            size, places = html_extraction.tree_match(a, b)
            assert size == plain(a, b) == len(places)
