"""Toxicity scores by non-negative positive-unlabelled learning.

Moderators confirm toxic texts; what they have not confirmed is not thereby
clean. The classifier therefore learns from confirmed toxic examples and
unlabelled text only. Its risk estimator corrects the unlabelled part by the
share of toxic texts (the class prior) and never lets the estimated risk of
the clean class fall below zero, so it cannot overfit the confirmed examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WordBytes, corpus_table, held_out, saved, text_chunks
from ledgerline.llm.near_duplicates import BASE, INVERSE, mixed

# Bounds of the training sample, in documents: the ones with the lowest hash of
# their id. They bound what the model is fitted on, not what it scores.
MAX_TOXIC = 4_000
MAX_UNLABELLED = 14_000
MAX_TERMS = 1_024
MIN_SUPPORT = 5
MIN_SURPRISE = 3.5  # standard deviations above the frequency in unlabelled texts
TOXIC_FROM = 0.3

PREFIX_BYTES = (4, 5, 6)
LONG_BYTES = 24
PART_CHARACTERS = (2, 3)


@dataclass
class ToxicityModel:
    """Weights of the terms (hashes of words and word beginnings) that mark toxic texts."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each whole text; null counts as empty."""
        found = np.full(len(texts), self.bias)
        for start, end in text_chunks(texts):
            for text, term in _present(texts[start:end], self.terms):
                np.add.at(found, start + text, self.weights[term])
        return 1 / (1 + np.exp(-np.clip(found, -30, 30)))


def _term_hashes(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, hash) of every word, then of every word beginning, then of parts of long words.

    Scripts without spaces write a sentence as one word. Of non-ASCII words of LONG_BYTES or
    more, all runs of two and three characters count as terms too.
    """
    words = WordBytes(texts)
    powers = np.cumprod(np.full(len(words.data), BASE, np.uint64))
    inverse = np.cumprod(np.full(len(words.data), INVERSE, np.uint64))
    total = np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * powers)

    def hashed(start: np.ndarray, end: np.ndarray, kind: int) -> np.ndarray:
        return mixed((total[end - 1] - total[start - 1]) * inverse[start]) & ~np.uint64(15) | np.uint64(kind)

    yield words.text, hashed(words.start, words.end, 0)
    length = words.end - words.start
    for size in PREFIX_BYTES:
        long = length >= size
        yield words.text[long], hashed(words.start[long], words.start[long] + size, size)
    high = np.cumsum(words.data >= 128)
    dense = np.flatnonzero((length >= LONG_BYTES) & (2 * (high[words.end - 1] - high[words.start - 1]) > length))
    if len(dense):
        begins = np.flatnonzero((words.data & 0xC0) != 0x80)
        word = np.searchsorted(words.start[dense], begins, side="right") - 1
        inside = (word >= 0) & (begins < words.end[dense[word]])
        for size in PART_CHARACTERS:
            first, end = begins[:-size], begins[size:]
            own = dense[word[:-size]]
            whole = inside[:-size] & (end <= words.end[own])
            yield words.text[own[whole]], hashed(first[whole], end[whole], 8 + size)


def _present(texts: list[str | None], terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, term index) of the known terms, each once per text."""
    if not len(terms):
        return
    for text, hashes in _term_hashes(texts):
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        hit = terms[at] == hashes
        pair = np.unique(text[hit] * len(terms) + at[hit])
        yield pair // len(terms), pair % len(terms)


def _distinct_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for start, end in text_chunks(texts):
            parts = [
                np.unique(np.stack([text.astype(np.uint64), term]), axis=1)
                for text, term in _term_hashes(texts[start:end])
            ]
            text, term = np.concatenate(parts, axis=1)
            order = np.argsort(text, kind="stable")
            cuts = np.searchsorted(text[order], np.arange(1, end - start))
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"].to_numpy()[start:end],
                    "terms": np.split(term[order].view(np.int64), cuts),
                }
            )


def fit(examples: DataFrame, prior: float) -> ToxicityModel:
    """Fit on a bounded table ``(text, toxic)``; rows not marked toxic are unlabelled.

    ``prior`` is the share of toxic texts among the unlabelled. With no toxic
    example every text scores 0.
    """
    rows = saved(examples.select("text", "toxic").mapInPandas(_distinct_terms, "toxic boolean, terms array<long>"), "example-terms")
    toxic, unlabelled = rows.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or prior <= 0:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    terms = _marking_terms(rows, toxic, unlabelled, prior)
    # Each example comes as the places of the chosen terms that it holds.
    known = F.array(*map(F.lit, terms.view(np.int64).tolist())).cast("array<long>")
    table = rows.select("toxic", F.array_intersect("terms", known).alias("terms")).toArrow()
    marked = np.array(table["toxic"].to_pylist(), bool)
    x = np.zeros((len(marked), len(terms)), np.float32)
    for i, own in enumerate(table["terms"]):
        x[i, np.searchsorted(terms, np.array(own.as_py(), np.int64).view(np.uint64))] = 1
    weights, bias = _non_negative_pu(x[marked], x[~marked], prior)
    return ToxicityModel(terms, weights, bias)


def _marking_terms(rows: DataFrame, toxic: int, unlabelled: int, prior: float) -> np.ndarray:
    """The terms most particular to toxic texts, sorted by hash.

    A term that only toxic texts use is 1/prior times as frequent among them as
    among unlabelled texts; half of that is asked for.
    """
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_if("toxic").alias("count"), F.count_if(~F.col("toxic")).alias("among")
    )
    rate = F.col("count") / toxic
    usual = (F.col("among") + 0.5) / (unlabelled + 1)
    surprise = (rate - usual) / F.sqrt((usual + 1 / toxic) / toxic)
    good = counts.where((F.col("count") >= MIN_SUPPORT) & (rate / usual >= 0.5 / prior) & (surprise >= MIN_SURPRISE))
    best = good.orderBy(F.desc("count"), "term").limit(MAX_TERMS).collect()
    return np.sort(np.array([r["term"] for r in best], np.int64).view(np.uint64))


def _non_negative_pu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier that minimise the non-negative PU risk.

    The risk is ``prior * E_toxic[loss(+)] + max(0, E_unlabelled[loss(-)] -
    prior * E_toxic[loss(-)])`` with the sigmoid loss, whose bound keeps a slightly
    wrong prior harmless; while the second part is negative, only its gradient is
    followed, upwards.
    """
    weights, bias = np.full(toxic.shape[1], 0.5), -2.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, 301):
        single = weights.astype(np.float32)
        p, u = toxic @ single + bias, unlabelled @ single + bias
        sp, su = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        steep_p, steep_u = sp * (1 - sp) / len(p), su * (1 - su) / max(len(u), 1)
        clean = su.sum() / max(len(u), 1) - prior * sp.mean()
        if clean >= 0:
            on_toxic, on_rest = -2 * prior * steep_p, steep_u
        else:
            on_toxic, on_rest = prior * steep_p, -steep_u
        slope = np.append(_sum(on_toxic, toxic) + _sum(on_rest, unlabelled) + 1e-5 * weights, on_toxic.sum() + on_rest.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def _sum(factors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (factors.astype(np.float32) @ rows).astype(np.float64)


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labels of documents that are not held out.

    The confirmed examples are labelled toxic; the unlabelled sample is drawn
    from all documents that are not held out, whatever their label.
    """
    seen = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    seen = seen.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    known, marked = seen.agg(F.count("*"), F.sum("label")).first()
    prior = (marked or 0) / known if known else 0.0
    by_hash = F.xxhash64("doc_id")
    toxic = seen.where("label = 1").orderBy(by_hash, "doc_id").limit(MAX_TOXIC).select("doc_id", F.lit(True).alias("toxic"))
    other = documents.where(~held_out(F.col("doc_id"))).select("doc_id").distinct()
    other = other.orderBy(by_hash, "doc_id").limit(MAX_UNLABELLED).select("doc_id", F.lit(False).alias("toxic"))
    # At most MAX_TOXIC + MAX_UNLABELLED ids.
    chosen = F.broadcast(toxic.union(other))
    return fit(documents.select("doc_id", "text").join(chosen, "doc_id"), prior)


def score(documents: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """``documents`` reduced to the columns ``keep``, with ``score`` from the whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of_text(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(text.tolist()))

    return documents.select(*keep, of_text("text").alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with the model trained on the labels beside them.

    ``predicted`` is 1 from a score of 0.3. Empty and null texts get the score of
    a text without marked terms. Repeated rows are scored alike.
    """
    documents = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    model = train(documents, corpus_table(spark, tables_dir, "labels", "doc_id", "toxic"))
    return score(documents, model, "doc_id").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def without_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject, all columns kept."""
    learn_from = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    model = train(learn_from, corpus_table(spark, tables_dir, "labels", "doc_id", "toxic"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of_text(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(text.tolist()))

    return documents.where(of_text("text") < TOXIC_FROM)
