"""Helpers shared by the corpus operators: inputs, saved tables, folds, word bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_root

# Bytes of text that the numpy steps hold as arrays at a time. One longer text
# is taken alone.
CHUNK_BYTES = 1_000_000


def corpus_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named Parquet table of a folder, reduced to the columns asked for."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: rows survive the loss of any executor, and steps
    that read the table more than once do not compute it again.
    """
    path = work_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def text_chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about CHUNK_BYTES characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


class WordBytes:
    """Lower-cased UTF-8 bytes of several texts with the place of every word.

    A word is a run of ASCII letters and non-ASCII bytes. ``data`` starts with
    a separator byte, has one between texts, and ends with eight of them.
    """

    def __init__(self, texts: list[str | None]):
        encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        self.data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n" * 8, np.uint8)
        letter = ((self.data >= 97) & (self.data <= 122)) | (self.data >= 128)
        edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
        self.start, self.end = edges[::2], edges[1::2]
        ends = np.cumsum([len(e) + 1 for e in encoded])
        self.text = np.searchsorted(ends, self.start, side="left")
