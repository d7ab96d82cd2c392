"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, folder of tables) and returns a
DataFrame.  It is written as Parquet, and the next stage reads it as its
documents.  ``run(spark, folder)`` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus.llm import benchmark_overlap, language, mixing, near_copies, token_blocks
from stratus.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose language is clear; texts without letters go."""
    return language.identify_documents(docs).where("language IS NOT NULL").select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_copies.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    return benchmark_overlap.without_overlaps(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw documents so that sources reach their target weights; a document may be drawn up to three times."""
    return mixing.mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files; returns each document's place, length and checksum."""
    return token_blocks.token_file_digest(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmark passages", without_benchmark),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
