"""Prepare a corpus for training: remove toxic texts, copies and repeated passages, then pack what is left.

Each stage takes ``(spark, docs, folder)`` and gives the table that the next
one starts from.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchlens.llm.exact_dedup import without_copies
from matchlens.llm.near_duplicates import without_near_duplicates
from matchlens.llm.packing import pack
from matchlens.llm.storage import written
from matchlens.llm.toxicity import without_toxic
from matchlens.llm.window_dedup import without_repeated_passages


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the texts that a network trained on the labelled ones doesn't find toxic."""
    return without_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts that differ in white space at most."""
    return without_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts that share most of their five-word sequences."""
    return without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier text has."""
    return without_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and lay them out in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near-duplicate join", remove_near_copies),
    ("substring dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
