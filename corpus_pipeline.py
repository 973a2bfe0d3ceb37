"""From raw documents to training sequences: each stage works on what the one before kept.

Stages take ``(spark, docs, sf_dir)`` and return a DataFrame. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omniscore.llm import exact_dedup, language_id, mixing, near_dedup, packing
from omniscore.llm.tables import read_table, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose language cannot be told."""
    return language_id.with_known_language(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near duplicates."""
    return near_dedup.without_near_copies(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep four fifths of the tokens, in the target proportions of domains and languages."""
    return mixing.mixed(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", one_of_equal_texts),
    ("near deduplication", one_of_near_copies),
    ("mixing", target_mixture),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what a stage returns is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
