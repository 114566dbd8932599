"""From raw documents to token blocks for training, one stage after the other.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table.  Its result
is written as Parquet and read again as the next stage's documents, so a lost
executor costs no more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from defectscope.llm import decontamination, minhash, mixing, queries, token_blocks, toxicity
from defectscope.sinks.tables import run_folder
from defectscope.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't hold for toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return toxicity.clean_documents(docs, queries.toxicity_model(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of all sequences of five words."""
    return minhash.one_of_each_group(docs, shingle_words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_contained_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's budget asks."""
    return mixing.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blocks of token ids, each document closed by id 2."""
    return token_blocks.token_blocks(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("token_blocks", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the stored token blocks."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
