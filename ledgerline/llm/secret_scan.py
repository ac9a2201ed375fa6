"""Secrets in text, in Spark SQL functions only.

Three kinds of secret have a telling form: values assigned to names such as
``password``, access key ids, and long hexadecimal numbers. Others only look
random. To find those, a window slides over every long unbroken string and its
Shannon entropy is kept up to date from the counts of the characters that enter
and leave. A string is reported if a window reaches the entropy that its
character class demands, unless the allow-list knows the string to be harmless.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus_table

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 12
# Kinds with a telling form, in the order in which spans with the same start are listed.
FORMS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Character classes of candidates and the bits per character that a window must reach. The
# first class that fits counts. Twenty random characters have about 3.4 and 4.0 bits.
CLASSES = {"random_hex": (r"^[0-9A-Fa-f]+$", 3.0), "random": (r"", 3.7)}
# Candidates that are no secrets: paths, slugs and names, whose digits never touch letters or only end a word; UUIDs.
ALLOWED = (
    r"^(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))",
    r"^[A-Za-z]+[0-9]{1,4}$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
)
# Lengths that are summed one by one; longer lists are summed in blocks of so many first.
BLOCK = 32


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, n: total + n)


def _with_matches(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Add column ``name``: ``(start, end, value)`` of the leftmost matches in ``text`` that don't overlap.

    Texts without a match are read once. In others the lengths of the matches and of
    the text before each give the positions, in code points.
    """
    rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    before = F.when(F.size("found") > 0, F.slice(F.split("text", pattern, -1), 1, F.size("found"))).otherwise(F.array())
    rows = rows.withColumn("lengths", F.zip_with("found", before, lambda m, b: F.char_length(m) + F.char_length(b)))
    block_numbers = F.sequence(F.lit(0), F.floor(F.size("lengths") / BLOCK).cast("int"))
    rows = rows.withColumn("blocks", F.transform(block_numbers, lambda b: F.slice("lengths", b * BLOCK + 1, F.lit(BLOCK))))
    starts = F.aggregate(
        "blocks", F.array(F.lit(0)), lambda sums, block: F.concat(sums, F.array(F.element_at(sums, -1) + _sum(block)))
    )
    ends = F.zip_with("blocks", F.slice(starts, F.lit(1), F.size("blocks")), lambda block, start: F.transform(
        block, lambda _, i: start + _sum(F.slice(block, F.lit(1), i + 1))
    ))
    spans = F.zip_with("found", F.flatten(ends), lambda m, end: F.struct(
        (end - F.char_length(m)).alias("start"), end.alias("end"), m.alias("value")
    ))
    return rows.withColumn(name, spans).drop("found", "lengths", "blocks")


def _weight(count: Column) -> Column:
    """``n log2 n``, the share of a character in a window's entropy."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(value: Column) -> Column:
    """The greatest entropy of any WINDOW consecutive characters of an ASCII string, in bits.

    ``counts`` holds one letter for each character code: A for none in the window,
    B for one, and so on. Each step changes the counts of two characters only.
    """
    none = ord("A")
    characters = F.split(value, "")
    leaving = F.concat(F.array_repeat(F.lit(None).cast("string"), WINDOW), characters)
    moves = F.slice(F.zip_with(characters, leaving, lambda i, o: F.struct(i.alias("into"), o.alias("out"))), F.lit(1), F.char_length(value))

    def count(counts: Column, character: Column) -> Column:
        return F.ascii(F.substring(counts, F.ascii(character) + 1, F.lit(1))) - none

    def changed(counts: Column, character: Column, by: int) -> Column:
        return F.overlay(counts, F.char(count(counts, character) + (none + by)), F.ascii(character) + 1, 1)

    def slide(state: Column, move: Column) -> Column:
        into, out, counts = move["into"], move["out"], state["counts"]
        more, less = count(counts, into), count(counts, out)
        grown = state["weight"] + _weight(more + 1) - _weight(more)
        weight = (
            F.when(out.isNull(), grown).when(into == out, state["weight"]).otherwise(grown + _weight(less - 1) - _weight(less))
        )
        now = (
            F.when(out.isNull(), changed(counts, into, 1))
            .when(into == out, counts)
            .otherwise(changed(changed(counts, into, 1), out, -1))
        )
        size = F.least(state["size"] + 1, F.lit(WINDOW))
        return F.struct(now.alias("counts"), weight.alias("weight"), size.alias("size"), state["least"].alias("least"))

    def step(state: Column, move: Column) -> Column:
        # The least weight of a full window is the greatest entropy.
        return F.transform(F.array(slide(state, move)), lambda s: F.struct(
            s["counts"].alias("counts"), s["weight"].alias("weight"), s["size"].alias("size"),
            F.when(s["size"] == WINDOW, F.least(s["least"], s["weight"])).otherwise(s["least"]).alias("least"),
        ))[0]

    start = F.struct(
        F.lit("A" * 128).alias("counts"), F.lit(0.0).alias("weight"), F.lit(0).alias("size"),
        F.lit(WINDOW * math.log2(WINDOW)).alias("least"),
    )
    return F.aggregate(moves, start, step, lambda s: math.log2(WINDOW) - s["least"] / WINDOW)


def with_secrets(df: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of every secret in column ``text``.

    Spans are ordered by start, then by kind as in FORMS and CLASSES. Spans of different
    kinds may overlap. A null or empty text has none; all columns stay, except that an
    earlier ``secrets`` is replaced. ``allowed`` lists patterns of harmless strings.
    """
    rows = df.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for kind, pattern in FORMS.items():
        rows = _with_matches(rows, kind, pattern)
    rows = _with_matches(rows, "candidate", CANDIDATE)
    if allowed:
        harmless = "|".join(f"(?:{pattern})" for pattern in allowed)
        rows = rows.withColumn("candidate", F.filter("candidate", lambda m: ~m["value"].rlike(harmless)))

    def judged(match: Column) -> Column:
        kind, needed = F.lit(None), F.lit(None)
        for name, (form, bits) in reversed(CLASSES.items()):
            fits = match["value"].rlike(form)
            kind, needed = F.when(fits, F.lit(name)).otherwise(kind), F.when(fits, F.lit(bits)).otherwise(needed)
        return F.struct(
            match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind"),
            (window_entropy(match["value"]) >= needed).alias("random"),
        )

    rows = rows.withColumn("candidate", F.transform("candidate", judged))
    assigned = F.filter(
        "assign", lambda m: F.char_length(F.regexp_extract(m["value"], ASSIGNED, 2)) >= ASSIGNED_CHARS
    )
    random = {kind: F.filter("candidate", _is_random(kind)) for kind in CLASSES}
    found = {**{kind: F.col(kind) for kind in FORMS}, "assign": assigned, **random}
    spans = F.array_sort(F.concat(*(_spans(kind, place, at) for place, (kind, at) in enumerate(found.items()))))
    secrets = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    kept = [F.col("row")[c].alias(c) for c in df.columns if c != "secrets"]
    return rows.select(*kept, secrets.alias("secrets"))


def _is_random(kind: str) -> Callable[[Column], Column]:
    return lambda candidate: candidate["random"] & (candidate["kind"] == kind)


def _spans(kind: str, place: int, matches: Column) -> Column:
    """Matches as spans that sort by start and then by the place of their kind."""
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), m["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the kinds with a telling form, and all spans."""
    documents = with_secrets(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    formed = F.filter("secrets", lambda s: s["kind"].isin(*FORMS))
    return documents.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in FORMS),
        F.sha2(listed(formed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
