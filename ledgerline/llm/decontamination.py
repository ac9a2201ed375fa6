"""Benchmark passages in training documents, by a positional inverted index.

The index holds a posting (term, document, position) for every document word
that the benchmark uses. A passage of the benchmark is looked up from its
rarest terms: their posting lists, moved back by the term's offset in the item,
are intersected, which leaves few places where item and document may agree. There
the lists of all other terms decide which windows of the item occur exactly.
Everything here is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus_table, lower_ascii, saved

WINDOW_WORDS = 10
# A window also counts as a near match if so many of its words stand in their places.
NEAR_WORDS = 8
# A near match lacks at most WINDOW_WORDS - NEAR_WORDS words, so two of these always agree.
RAREST = WINDOW_WORDS - NEAR_WORDS + 2

# Words are runs of digits, ASCII letters and non-ASCII characters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PLACE = ["doc", "version"]


def words_of(text: Column) -> Column:
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def _keyed(documents: DataFrame) -> DataFrame:
    """Add a key for id and text. Rows that share both share all findings."""
    return documents.withColumns(
        {"doc": F.coalesce("doc_id", F.lit(0)), "version": F.xxhash64(F.coalesce("text", F.lit("")))}
    )


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``(item, item_id, words, window)``: items with at least one word and their window length."""
    items = benchmark.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words")).distinct()
    items = items.where(F.size("words") > 0).withColumn("window", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    return saved(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")


def build_index(documents: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Terms ``(term, word)`` of the items and their postings ``(term, doc, version, position)``."""
    terms = items.select(F.explode("words").alias("word")).distinct()
    terms = saved(terms.withColumn("term", F.monotonically_increasing_id()), "index-terms")
    words = _keyed(documents).select(*PLACE, F.posexplode(words_of(F.col("text"))).alias("position", "word"))
    return terms, saved(words.join(terms, "word").select("term", *PLACE, "position"), "index-postings")


def find_passages(items: DataFrame, terms: DataFrame, postings: DataFrame) -> DataFrame:
    """``(doc, version, item, shift, window, exact, near)``: windows of items found in documents.

    ``shift`` is the document position of the item's first word, ``exact`` and
    ``near`` are the item positions at which matching windows start.
    """
    places = items.select("item", "window", F.posexplode("words").alias("offset", "word")).join(terms, "word")
    frequency = postings.groupBy("term").agg(F.count("*").alias("n"))
    ranked = (
        places.join(frequency, "term", "left")
        .groupBy("item", "window")
        .agg(F.array_sort(F.collect_list(F.struct("offset", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("all"))
    )
    rarest = F.transform(
        F.sequence(F.lit(1), F.size("all") - F.col("window") + 1),
        lambda i: F.slice(
            F.array_sort(F.transform(F.slice("all", i, F.col("window")), lambda p: F.struct(p["n"], p["offset"], p["term"]))),
            1,
            RAREST,
        ),
    )
    probes = ranked.select("item", "window", F.explode(F.array_distinct(F.flatten(rarest))).alias("probe"))
    probes = saved(probes.select("item", "window", "probe.offset", "probe.term"), "index-probes")
    # Where a window nearly occurs, two of its rarest words give the same shift (its one word, if it has no more).
    shift = (F.col("position") - F.col("offset")).alias("shift")
    aligned = (
        postings.join(probes, "term")
        .select(*PLACE, "item", "window", shift, "offset")
        .groupBy(*PLACE, "item", "window", "shift")
        .agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        .where((F.col("low") < F.col("high")) | (F.col("window") < 2))
    )
    aligned = saved(aligned.drop("low", "high"), "index-alignments")
    wanted = aligned.join(places.select("item", "offset", "term"), "item")
    wanted = wanted.withColumn("position", F.col("shift") + F.col("offset"))
    there = postings.join(aligned.select(*PLACE).distinct(), PLACE, "left_semi")
    matched = (
        wanted.join(there, [*PLACE, "position", "term"])
        .groupBy(*PLACE, "item", "shift", "window")
        .agg(F.array_sort(F.collect_set("offset")).alias("at"))
    )

    def starts(words: Column) -> Column:
        """Offsets from which ``words`` matches lie within one window."""
        return F.filter("at", lambda o, i: F.coalesce(F.get(F.col("at"), i + words - 1) - o < F.col("window"), F.lit(False)))

    near = F.least(F.lit(NEAR_WORDS), F.col("window"))
    matched = matched.withColumns({"exact": starts(F.col("window")), "near": starts(near)})
    return saved(matched.where(F.size("near") > 0).drop("at"), "index-matches")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document key: ``n_hit`` words inside exact matches, ``items`` and ``near_items`` (ids)."""
    items = benchmark_items(benchmark)
    found = find_passages(items, *build_index(documents, items)).join(items.select("item", "item_id"), "item")
    covered = found.select(*PLACE, "shift", "window", F.explode("exact").alias("start"))
    covered = covered.select(
        *PLACE, F.explode(F.sequence(F.col("shift") + F.col("start"), F.col("shift") + F.col("start") + F.col("window") - 1)).alias("at")
    )
    hits = covered.distinct().groupBy(*PLACE).agg(F.count("*").alias("n_hit"))
    named = found.groupBy(*PLACE).agg(
        F.array_sort(F.collect_set(F.when(F.size("exact") > 0, F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set("item_id")).alias("near_items"),
    )
    return saved(named.join(hits, PLACE, "left"), "contaminated-documents")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items; null has no words."""
    documents = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    found = contamination(documents, corpus_table(spark, tables_dir, "benchmark", "item_id", "text"))
    counted = _keyed(documents).select("doc_id", *PLACE, F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(found, PLACE, "left").select(
        "doc_id",
        F.col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
    )


def without_benchmark(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark window, all columns kept."""
    found = contamination(documents.select("doc_id", "text"), corpus_table(spark, tables_dir, "benchmark", "item_id", "text"))
    hit = found.where("n_hit > 0").select(F.col("doc").alias("_hit_doc"), F.col("version").alias("_hit_version"))
    doc, version = F.coalesce(documents["doc_id"], F.lit(0)), F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    return documents.join(hit, (doc == hit["_hit_doc"]) & (version == hit["_hit_version"]), "left_anti")
