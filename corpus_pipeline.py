"""From raw documents to a mixed training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame with the
columns of documents. ``run`` writes every stage's result to the shared work
folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm.decontamination import contamination
from staycast.llm.expressions import originals, packed
from staycast.llm.language_id import in_known_language, train
from staycast.llm.line_dedup import deduplicate_lines
from staycast.llm.mixing import mixed_documents
from staycast.llm.near_duplicates import near_duplicates
from staycast.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are not in any of the languages that the corpus names, or have no text."""
    return in_known_language(docs, train(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents that had no others."""
    found = deduplicate_lines(packed(docs, "doc_id", "text")).where((F.col("lines.dropped") == 0) | F.col("text").rlike(r"\S"))
    kept = found.select(*originals(found, docs))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = contamination(packed(docs, "doc_id", "text"), benchmark)
    return found.where(~F.col("overlap.contaminated")).select(*originals(found, docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
