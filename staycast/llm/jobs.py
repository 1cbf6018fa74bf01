"""Corpus jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import (chat_format, context_tree, decontamination, fingerprints, language_id, line_dedup, mixing,
                          near_duplicates, neighbours, quality, repeated_passages, spelling, token_alignment)
from staycast.llm.storage import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def passages_shared_by_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat passages of other documents."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.mix_report(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, with a third of them held out from training."""
    return language_id.language_report(_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under the context-tree model and a word baseline."""
    return context_tree.probability_report(_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), width=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, with a third of the labels held out."""
    return quality.quality_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_vectors(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that repeat earlier ones: doc_id, n_lines, n_dropped, text."""
    found = line_dedup.deduplicate_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.dropped").alias("n_dropped"), "text")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common forms and roots of the words of all documents, with known misspellings among them."""
    words = stored(spelling.word_counts(_table(spark, data_dir, "documents")), "words")
    return spelling.spelling_variants(words)


def tokenizer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in each document."""
    return token_alignment.token_alignment(_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    return fingerprints.fingerprint_groups(_table(spark, data_dir, "documents"), width=4)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the training text."""
    return chat_format.format_report(conversations)
