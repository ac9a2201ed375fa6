"""Document fingerprints by one-permutation MinHash, in Spark SQL functions only.

All word shingles of a text are hashed once; the leading bits of a hash choose
a bin, and each bin keeps its smallest hash. Empty bins borrow from others in an
order fixed per bin (optimal densification), so that similar texts borrow alike.
Of each bin's hash only the four lowest bits are stored: one hex digit. The share
of equal digits, corrected for the ones equal by chance, estimates the Jaccard
similarity of the texts' shingles.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import corpus_table
from ledgerline.llm.ordering import with_next

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
DIGIT_BITS = 4
# Bins that each empty bin asks one after the other before it compares all filled ones.
PROBES = 16
SHIFT = 64 - BIN_BITS


def _probes() -> list[list[int]]:
    """For each probe, the bin that every bin asks; the same in every run."""
    order = random.Random(20_011)
    each = [order.sample([b for b in range(BINS) if b != own], PROBES) for own in range(BINS)]
    return [[asked[probe] for asked in each] for probe in range(PROBES)]


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text``: a hex digit for each bin.

    Words are separated by white space. A text of fewer than five words is one
    shingle; a null, empty or blank text has an empty fingerprint.
    """
    words, hashes, bins = f"_{name}_words", f"_{name}_hashes", f"_{name}_bins"
    # Every step is a column of its own, so that no expression is computed once per array element.
    word_hashes = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    df = df.withColumn(words, word_hashes)
    shingles = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.least(F.size(words), F.lit(1)))),
        lambda word, i: F.xxhash64(word, *(F.get(F.col(words), i + n) for n in range(1, SHINGLE_WORDS))),
    )
    # One largest possible hash per bin marks the bins that get no shingle.
    largest = [_signed((b << SHIFT) | ((1 << SHIFT) - 1)) for b in range(BINS)]
    df = df.withColumn(hashes, F.sort_array(F.concat(shingles, F.array(*map(F.lit, largest)))))
    smallest = F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(F.col(hashes), i - 1))))
    empty = F.lit((1 << SHIFT) - 1)
    df = df.withColumn(
        bins, F.transform(smallest, lambda h: F.when(h.bitwiseAND(empty) != empty, h))
    )
    return df.withColumn(name, F.when(F.size(words) > 0, _densified(F.col(bins))).otherwise("")).drop(words, hashes, bins)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, SHIFT)


def _digit(value: Column) -> Column:
    return F.lower(F.hex(value.bitwiseAND((1 << DIGIT_BITS) - 1)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _densified(bins: Column) -> Column:
    """The digits of all bins; an empty bin takes the digit of the first filled bin in its own order.

    The order starts with the probes. The few texts that fill none of them have
    few filled bins, and the one with the smallest hash for this bin comes next.
    """
    asked = [F.array(*map(F.lit, probe)) for probe in _probes()]

    def filled(own: Column, i: Column) -> Column:
        ranked = F.transform(F.filter(bins, lambda h: h.isNotNull()), lambda h: F.struct(
            F.xxhash64(_bin(h), i).alias("rank"), h.alias("hash")
        ))
        return F.coalesce(own, *(F.get(bins, F.get(probe, i)) for probe in asked), F.array_min(ranked)["hash"])

    return F.array_join(F.transform(bins, lambda own, i: _digit(filled(own, i))), "")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1.

    Two empty fingerprints are alike, an empty and a filled one are not.
    """
    digits = F.sequence(F.lit(1), F.lit(BINS))
    equal = F.size(F.filter(digits, lambda i: F.col(a).substr(i, F.lit(1)) == F.col(b).substr(i, F.lit(1)))) / BINS
    chance = 1 / (1 << DIGIT_BITS)
    estimate = F.greatest((equal - chance) / (1 - chance), F.lit(0.0))
    return F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(estimate)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with their likeness.

    The edited text has its second half replaced by the beginning of the next
    document's text, which shows how well the fingerprints measure an overlap.
    """
    documents = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    documents = documents.withColumn("text", F.coalesce("text", F.lit("")))
    documents = with_next(with_fingerprint(documents, "text", "fingerprint"), "doc_id", ["text", "fingerprint"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    documents = with_fingerprint(documents.withColumn("edited", edited), "edited", "edited_fingerprint")
    return documents.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
