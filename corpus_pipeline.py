"""Prepare a text corpus for training: clean it, then turn it into token ids.

Each stage takes all documents that the one before it kept and returns a table
with the same columns; the last one returns ids. Between stages the documents
lie as Parquet in the cluster's shared folder, so a lost executor costs no
finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, near_duplicates, privacy, sentencepiece_codec, toxicity
from ledgerline.llm.common import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.without_toxic(spark, docs, sf_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return decontamination.without_benchmark(spark, docs, sf_dir)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is generalised or removed; every document stays."""
    return privacy.without_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every text becomes a list of SentencePiece ids, which is decoded again as a check."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
    return sentencepiece_codec.encode(docs, sentencepiece_codec.load_vocabulary(model), "doc_id", "lang", "source")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
