"""Languages of a document as a mixture, inferred by expectation-maximisation.

Every word of a document comes from one of several languages. Byte trigram
likelihoods, counted over all labelled training documents, say how well each
language explains a word; expectation-maximisation finds the proportions of
the languages that explain the whole document best. A language stays in the
set only while it raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import WordBytes, corpus_table, held_out, text_chunks

UNKNOWN = "und"
GRAM_BITS = 16
ROUNDS = 8


@dataclass
class LanguageModel:
    """Log-likelihood of every hashed trigram (rows) in every language (columns)."""

    languages: list[str]
    likelihood: np.ndarray

    def mixture(self, texts: list[str | None]) -> np.ndarray:
        """Proportion of each language per text; all zero for a text without a letter."""
        shares = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return shares
        for start, end in text_chunks(texts):
            words = WordBytes(texts[start:end])
            if len(words.start):
                shares[start:end] = self._mixture(words, end - start)
        return shares

    def _mixture(self, words: WordBytes, n: int) -> np.ndarray:
        # A word's trigrams start at the separator before it and end at the one after it.
        total = np.cumsum(self.likelihood[_grams(words.data)], axis=0, dtype=np.float64)
        last = np.minimum(words.end - 1, len(total)) - 1
        before = np.where((words.start >= 2)[:, None], total[words.start - 2], 0)
        each = total[last] - before
        each = np.exp(each - each.max(axis=1, keepdims=True)).astype(np.float32) + 1e-9
        docs, first, count = np.unique(words.text, return_index=True, return_counts=True)
        row = np.repeat(np.arange(len(docs)), count)
        share = np.full((len(docs), each.shape[1]), 1 / each.shape[1], np.float32)
        share = _maximised(each, share, row, first, count)
        penalty = 0.5 * np.log(count) + 3
        for _ in range(each.shape[1] - 1):
            mixed = np.einsum("ij,ij->i", each, share[row])
            loss = np.full(share.shape, np.inf)
            for k in range(share.shape[1]):
                rest = 1 - share[:, k]
                left = (mixed - each[:, k] * share[row, k]) / np.maximum(rest, 1e-6)[row]
                loss[:, k] = np.add.reduceat(np.log(mixed) - np.log(np.maximum(left, 1e-12)), first)
            loss[share <= 0] = np.inf
            weak = loss.argmin(axis=1)
            drop = (loss[np.arange(len(docs)), weak] < penalty) & ((share > 0).sum(axis=1) > 1)
            if not drop.any():
                break
            share[drop, weak[drop]] = 0
            share /= share.sum(axis=1, keepdims=True)
            share = _maximised(each, share, row, first, count, 2)
        found = np.zeros((n, each.shape[1]))
        found[docs] = share
        return found


def _maximised(each, share, row, first, count, rounds: int = ROUNDS) -> np.ndarray:
    """Language shares after some rounds of expectation-maximisation over the words."""
    for _ in range(rounds):
        part = each * share[row]
        part /= part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part, first, axis=0) / count[:, None]
    return share.astype(np.float32)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the three bytes from each position on; bytes that aren't letters count alike."""
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    kept = np.where(letter, data, 32).astype(np.uint32)
    mixed = (kept[:-2] | kept[1:-1] << np.uint32(8) | kept[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - GRAM_BITS)


def train(labelled: DataFrame) -> LanguageModel:
    """Count trigrams per language over all rows of ``(text, lang)``.

    Each task adds up its own rows first; what reaches the driver is one count
    per language and trigram hash, whatever the number of documents.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                texts = texts.tolist()
                total = totals.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                for start, end in text_chunks(texts):
                    total += np.bincount(_grams(WordBytes(texts[start:end]).data), minlength=len(total))
        for lang, total in totals.items():
            gram = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": total[gram]})

    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    rows = usable.mapInPandas(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = rows.toArrow().to_pandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((1 << GRAM_BITS, len(languages)), 0.2)
    for k, lang in enumerate(languages):
        own = table[table["lang"] == lang]
        counts[own["gram"].to_numpy(), k] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """Add ``lang_pred``, its share ``score``, and ``languages``, the whole set found.

    A null text or one without a letter is ``und`` with a score of 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages array<string>")
    def of_text(text: pd.Series) -> pd.DataFrame:
        model = shared.value
        texts = text.tolist()
        share = model.mixture(texts) if model.languages else np.zeros((len(texts), 1))
        names = np.array([*model.languages, UNKNOWN], object)
        known = np.array([s > 0 and any(c.isalpha() for c in t or "") for s, t in zip(share.max(axis=1), texts)], bool)
        best = np.where(known, share.argmax(axis=1), len(names) - 1)
        return pd.DataFrame(
            {
                "lang_pred": names[best],
                "score": np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0),
                "languages": [list(names[np.flatnonzero(s)]) if k else [] for s, k in zip(share, known)],
            }
        )

    return documents.select(*keep, of_text("text").alias("found")).select(*keep, "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    documents = corpus_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = train(documents.where(~held_out(F.col("doc_id"))))
    found = identify(documents, model, "doc_id")
    return found.withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )
