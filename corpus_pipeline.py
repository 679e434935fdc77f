"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents that the one before kept, and is written as Parquet before
the next begins, so a restart loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.language_mixture import UNKNOWN, document_languages
from shopstar.llm.line_dedup import without_repeated_lines
from shopstar.llm.packing import packed_pieces
from shopstar.llm.shingle_join import similar_documents
from shopstar.llm.staging import staged
from shopstar.llm.toxicity import toxicity_scores
from shopstar.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones; rows with a null id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return without(docs, toxicity_scores(docs, read_table(spark, sf_dir, "labels")).where("predicted = 1"))


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: empty ones and those without letters."""
    return without(docs, document_languages(docs).where(F.col("lang_pred") == UNKNOWN))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line of each group of similar lines, and documents that have a line left."""
    left = without_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words."""
    return without(docs, similar_documents(docs, words=5, percent=80).where("component_id <> doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unreadable),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
