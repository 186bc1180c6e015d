"""Corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    alignment, decontaminate, language_model, main_text, maxscore, packing, quality, repeated_text, sequence_files, similarity_join,
    toxicity,
)
from tidemark.sources.tables import read_table

#: Toxicity score from which a text counts as toxic.
TOXIC_SCORE = 0.7


def id_remainder(column: str, parts: int) -> Column:
    """CRC-32 of an id, written as text, modulo `parts`: a fixed way to hold documents out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similarity_join.similar_groups(read_table(spark, sf_dir, "documents"))


def packed_sequence_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token-id matrices of all documents, packed task by task."""
    return sequence_files.write_packed_sequences(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels").filter(id_remainder("doc_id", 3) != 1)
    scores = toxicity.toxic_passages(docs, labels)
    return scores.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "passages")


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good, with their importance weights."""
    return quality.select_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items."""
    return decontaminate.contamination_report(read_table(spark, sf_dir, "documents"),
                                              read_table(spark, sf_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best inner products among all vectors for every twentieth one."""
    vectors = maxscore.whole_terms(read_table(spark, sf_dir, "embeddings"), 64)
    return maxscore.top_products(vectors, vectors.filter(F.col("id") % 20 == 0), 20)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a model learned from four fifths of them."""
    held_out = id_remainder("doc_id", 5) == 1
    scores = language_model.score_texts(read_table(spark, sf_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = main_text.extract_main_text(read_table(spark, sf_dir, "pages"), keep_col="url")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align_tokens(read_table(spark, sf_dir, "documents"))


def unrepeated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    left = repeated_text.remove_repeated_text(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
