"""Personal data: direct identifiers by pattern, revealing terms by information.

Mail addresses, IP addresses, card and phone numbers are found by pattern. A
nickname or a project name can give away the same person without matching any
pattern. Corpus co-occurrence shows which terms do: if most documents with a term
also hold one identifier, in several independent contexts, seeing the term
leaves hardly any uncertainty about the identifier. Such terms are treated as
personal data too.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus_table, saved

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# Column that holds a document's revealing terms; no other column may have its name.
REVEALING = "_revealing_terms"

# A term discloses an identifier if it leaves at most so many bits of uncertainty about it ...
MAX_BITS_LEFT = 1.0
# ... and shares documents with it in at least so many independent contexts.
MIN_CONTEXTS = 3
# ... and is at least so many times (as a power of two) likelier to meet it than documents without the term.
MIN_BITS_GAINED = 1.0
# Both chances are taken so many standard errors less favourably than counted, as few documents prove little.
ERRORS = 2.0
NEAR_WORDS = 5
NEAR_CHARS = 200

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")

Span = tuple[str, int, int]


def identifiers(text: str) -> list[Span]:
    """``(kind, start, end)`` of the direct identifiers, by kind and then by start.

    Of each kind, the leftmost matches that don't overlap; matches that fail the
    kind's test (address parts up to 255, card checksum, digits) are dropped.
    """
    found = _mails(text) if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if _is_address(m[0])]
        found += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(_is_digit, m[0])) <= 15]
    return found


def _mails(text: str) -> list[Span]:
    """Each ``@`` is looked at once: the name before it, then the host after it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def _is_digit(char: str) -> bool:
    return "0" <= char <= "9"


def _is_address(match: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in match.split(".")]
    return all(len(p) <= 3 and int(p) <= 255 for p in parts)


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if _is_digit(c)]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits)))
    return sum(doubled) % 10 == 0


def _near(text: str, start: int, end: int) -> list[str]:
    before = WORD.findall(text[max(0, start - NEAR_CHARS) : start].lower())[-NEAR_WORDS:]
    return before + WORD.findall(text[end : end + NEAR_CHARS].lower())[:NEAR_WORDS]


def _sightings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each identifier with the words of its document and the company it keeps there.

    The company is the two least hashes of the words near it, of those with four
    letters or more if there are any, so slightly changed copies of one passage
    mostly count as the same context. ``inside`` lists the words that stand only
    within identifiers, which is no context. ``documents`` is 1 at an identifier's first
    place in a document and 0 at others.
    """
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = identifiers(text or "")
            terms, inside, seen = [], [], set()
            if found:
                rest = text
                for _, start, end in found:
                    rest = rest[:start] + " " * (end - start) + rest[end:]
                terms = list(set(WORD.findall(text.lower())))
                inside = list(set(terms) - set(WORD.findall(rest.lower())))
            for kind, start, end in found:
                entity = f"{kind}:{text[start:end].lower()}"
                near = set(_near(text, start, end))
                near = {w for w in near if len(w) >= 4} or near
                company = [*sorted(zlib.crc32(w.encode("utf-8", "replace")) for w in near)[:2], 0, 0]
                rows.append((entity, company[0], company[1], int(entity not in seen), terms, inside))
                seen.add(entity)
        yield pd.DataFrame(rows, columns=["entity", "first", "second", "documents", "terms", "inside"])


def revealing_terms(documents: DataFrame) -> DataFrame:
    """``(term)``: the words of the corpus that disclose an identifier.

    A term's documents that hold the identifier are set against all its documents, and
    against the other documents: where an identifier is common anyway, common words
    meet it often and still disclose nothing.
    Each distinct context counts once, however often its passage was copied, so
    copies neither make contexts nor take any away.
    """
    sightings = documents.select("text").mapInPandas(
        _sightings, "entity string, first long, second long, documents long, terms array<string>, inside array<string>"
    )
    sightings = saved(sightings, "identifier-sightings")
    # An identifier with fewer contexts than a term needs can have no such term.
    often = sightings.select("entity", "first", "second").distinct().groupBy("entity").count()
    often = often.where(F.col("count") >= MIN_CONTEXTS).select("entity")
    context = F.when(F.array_contains("inside", F.col("term")), F.lit(None)).when(F.crc32(F.encode("term", "UTF-8")) == F.col("first"), F.col("second")).otherwise(F.col("first"))
    pairs = (
        sightings.join(often, "entity", "left_semi")
        .select("entity", "first", "second", "documents", "inside", F.explode("terms").alias("term"))
        .groupBy("entity", "term", context.alias("context"))
        .agg(F.sum("documents").alias("n"))
        .groupBy("entity", "term")
        .agg(F.sum("n").alias("both"), F.count("context").alias("contexts"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
    )
    pairs = saved(pairs, "identifier-terms")
    if pairs.isEmpty():
        return pairs.select("term")
    # Every word is counted before the join, so that common candidates do not multiply rows.
    words = documents.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
    total = words.groupBy("term").agg(F.count("*").alias("all"))
    holding = sightings.groupBy("entity").agg(F.sum("documents").alias("holding"))
    known = F.least(F.col("both") / F.col("all"), F.lit(1.0))
    sure = known - ERRORS * F.sqrt(known * (1 - known) / F.col("all"))
    others = F.greatest(F.lit(documents.count()) - F.col("all"), F.lit(0))
    elsewhere = F.least((F.greatest(F.col("holding") - F.col("both"), F.lit(0)) + 0.5) / (others + 1), F.lit(1.0))
    likely = elsewhere + ERRORS * F.sqrt(elsewhere * (1 - elsewhere) * others) / (others + 1)
    reveals = (-F.log2(known) <= MAX_BITS_LEFT) & (sure >= likely * 2**MIN_BITS_GAINED)
    found = pairs.join(total, "term").join(holding, "entity").where(reveals)
    return saved(found.select("term").distinct(), "revealing-terms")


def _terms_by_document(documents: DataFrame, terms: DataFrame) -> DataFrame:
    words = documents.select("doc_id", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("term"))
    own = words.join(terms, "term", "left_semi").groupBy("doc_id").agg(F.collect_set("term").alias("terms"))
    return saved(own, "document-terms")


def all_spans(text: str | None, terms: set[str]) -> list[Span]:
    """Direct identifiers, then the revealing terms that don't touch any of them."""
    found = identifiers(text or "")
    if terms:
        taken = sorted((start, end) for _, start, end in found)
        starts = [start for start, _ in taken]
        reach = [0, *accumulate((end for _, end in taken), max)]
        for word in WORD.finditer(text or ""):
            if word[0].lower() in terms and reach[bisect_left(starts, word.end())] <= word.start():
                found.append((TERM, *word.span()))
    return found


def with_revealing_terms(documents: DataFrame) -> DataFrame:
    """Add column REVEALING, the revealing terms in each document (null if none).

    Documents that share a ``doc_id`` share the terms; where a text lacks one of
    them, it is simply not found there.
    """
    terms = revealing_terms(documents)
    if terms.isEmpty():
        return documents.withColumn(REVEALING, F.lit(None).cast("array<string>"))
    own = _terms_by_document(documents, terms).toDF("_revealing_for", REVEALING)
    return documents.join(own, documents["doc_id"].eqNullSafe(own["_revealing_for"]), "left").drop("_revealing_for")


def redact(text: str | None, terms: set[str]) -> str | None:
    """The text with identifiers replaced by their kind and revealing terms removed."""
    if text is None:
        return None
    pieces, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in all_spans(text, terms)):
        if end > at:
            pieces += [text[at:start], "" if kind == TERM else f"[{kind}]"]
            at = end
    return "".join([*pieces, text[at:]])


def without_personal_data(documents: DataFrame) -> DataFrame:
    """All documents with personal data generalised or removed from ``text``."""

    @F.pandas_udf("string")
    def redacted(text: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([redact(t, set() if s is None else set(s)) for t, s in zip(text, terms)], dtype=object)

    columns = [F.col(f"`{c}`") if c != "text" else redacted("text", REVEALING).alias("text") for c in documents.columns]
    return with_revealing_terms(documents).select(*columns)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document; null counts as an empty text.

    ``base_sha256`` digests the direct identifiers, ``spans`` lists all findings
    as ``kind:start:end`` in code points.
    """
    documents = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)

    @F.pandas_udf(f"{counts}, base string, spans string")
    def found(text: pd.Series, terms: pd.Series) -> pd.DataFrame:
        rows = []
        for one, own in zip(text, terms):
            spans = all_spans(one, set() if own is None else set(own))
            listed = [f"{k}:{s}:{e}" for k, s, e in spans]
            base = [x for x, span in zip(listed, spans) if span[0] != TERM]
            rows.append((*(sum(s[0] == k for s in spans) for k in KINDS), ",".join(base), ",".join(listed)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"])

    rows = with_revealing_terms(documents).select("doc_id", found("text", REVEALING).alias("found"))
    return rows.select(
        "doc_id", *(f"found.n_{k}" for k in KINDS), F.sha2("found.base", 256).alias("base_sha256"), "found.spans"
    )
