"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack documents.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, packing, quality, similarity_join, toxicity
from tidemark.llm.queries import TOXIC_SCORE
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't resemble the ones labelled good."""
    chosen = quality.select_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages."""
    scores = toxicity.toxic_passages(docs, read_table(spark, sf_dir, "labels"))
    toxic = scores.filter(F.col("score") >= TOXIC_SCORE).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = similarity_join.similar_groups(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    matches = decontaminate.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(matches.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents to training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
