"""Ready-to-run corpus jobs: job(spark, folder) works on the whole tables below the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from carestar.llm import (languages, lexical_search, licenses, mixing, near_duplicates as duplicates, nearest, neural_lm, packing,
                          repetition, token_counts, token_files, word_bpe)
from carestar.session import hand_over_fewer_rows, scratch_path

#: Ids that end a document in token files and in packed sequences.
FILE_END, SEQUENCE_END = 2, 1


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    hand_over_fewer_rows(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(parts: int) -> Column:
    """A stable fold of each document: the CRC-32 of its id as text, modulo parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and what is left once lines repeated inside it are dropped."""
    trees = token_counts.token_trees(_documents(spark, folder))
    edited = token_counts.apply_edits(trees, token_counts.cut_repeated_lines)
    return edited.select("doc_id", F.col("n_tokens_before").alias("n_tokens"), F.col("n_tokens").alias("n_tokens_deduplicated"),
                         "n_encoded")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their four-word shingles, and the one to keep of each."""
    return duplicates.near_duplicates(_documents(spark, folder), words=4, percent=80)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest.nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = languages.identify_languages(docs, languages.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size, symbols and repetition of every document, and whether the quality rules keep it."""
    return repetition.repetition_measures(_documents(spark, folder))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list, from the files, where each one's ids lie and their checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path, FILE_END)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, by source weights 3, 1, 2."""
    return mixing.plan_mix(_documents(spark, folder)).select(
        F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("part")).alias("taken"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them, beside that by word frequencies."""
    return neural_lm.score_texts(_documents(spark, folder), _fold(7) == 2)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, how much of it is there, and where."""
    return licenses.find_licenses(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 2048 tokens."""
    pieces = packing.pack_sequences(_documents(spark, folder), SEQUENCE_END, 2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def word_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's word tokens, and the digest of the text decoded from them."""
    encoded = word_bpe.decode_documents(word_bpe.encode_documents(_documents(spark, folder)))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item by its terms."""
    return lexical_search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)
