"""Queries that apply each operation to the whole tables of a folder.

Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds the tables as
``{name}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope.llm import caps, collocations, decontamination, licenses, lines, minhash, mixing, personal_data, repeated_windows, suffixes, token_blocks, toxicity
from defectscope.sinks.tables import run_folder
from defectscope.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: at least 80% of all pairs of words in a row are shared."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once."""
    cut = suffixes.without_repeats(_table(spark, tables_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token blocks, each document closed by id 2, and describes each document as read back."""
    path = run_folder(spark, "token-blocks")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_blocks.token_blocks(_table(spark, tables_dir, "documents"), tokenizer, end_id=2).write.parquet(path)
    return token_blocks.read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, 1, ..."""
    return mixing.with_mix(_table(spark, tables_dir, "documents")).select(
        "doc_id", "_mix.size", "_mix.source_size", "_mix.target", "_mix.taken")


def held_out(doc_id: Column) -> Column:
    """Whether a document is of the fifth that no labels are learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents that aren't held out."""
    return toxicity.fit(toxicity.bounded_examples(docs, labels.where(~held_out(F.col("doc_id"))), "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, with its toxic passages."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity_model(docs, _table(spark, tables_dir, "labels"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.text_toxicity(F.col("text"), model).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("fixed", 256).alias("base_sha256"), "spans")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that an earlier one has, exactly or but for a word."""
    return lines.without_repeated_lines(_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most strongly associated phrases of two or three words in each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def documents_without_repeated_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 20 words that occur earlier."""
    cut = repeated_windows.without_repeated_windows(_table(spark, tables_dir, "documents"), size=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or edited, with one row for each item."""
    blocks = decontamination.item_blocks(_table(spark, tables_dir, "benchmark"))
    docs = _table(spark, tables_dir, "documents")
    return docs.select("doc_id", F.explode(decontamination.contained_items(docs["text"], blocks)).alias("hit")).select("doc_id", "hit.*")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return caps.near_vectors(_table(spark, tables_dir, "embeddings"), least=0.95)
