"""From raw documents to packed training sequences.

    from corpus_pipeline import run
    sequences = run(spark, "s3://bucket/landed")

The stages run in order; each one's result is written as Parquet and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.llm.jobs import SEQUENCE_END
from carestar.llm.languages import drop_unknown_languages, fit_languages
from carestar.llm.mixing import mix_documents
from carestar.llm.near_duplicates import drop_near_duplicates
from carestar.llm.packing import pack_sequences
from carestar.llm.repetition import drop_repetitive
from carestar.session import hand_over_fewer_rows, scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are very short or mostly repeat themselves."""
    hand_over_fewer_rows(spark)
    return drop_repetitive(docs)


def language_identification(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled ones have."""
    hand_over_fewer_rows(spark)
    return drop_unknown_languages(docs, fit_languages(docs))


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    hand_over_fewer_rows(spark)
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until every source has its weight."""
    hand_over_fewer_rows(spark)
    return mix_documents(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 tokens."""
    hand_over_fewer_rows(spark)
    return pack_sequences(docs, SEQUENCE_END, 2048)


STAGES = [("quality rules", quality_rules), ("language identification", language_identification),
          ("near-duplicate removal", near_deduplication), ("source mixing", source_mixing), ("sequence packing", sequence_packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
