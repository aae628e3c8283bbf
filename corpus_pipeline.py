"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the stage
before kept, and returns those that it keeps, with the columns of the
documents table. The last one returns the packed pieces. :func:`run` writes
the result of each stage as Parquet and reads it again, so a failure costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import benchmark_leaks, mixture_packing, near_duplicates, quality_classifier, repeated_lines
from topicflow.llm.queries import QUALITY_THRESHOLD, quality_weights, tokenizer_file
from topicflow.llm.shared_tables import written
from topicflow.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scores = quality_classifier.scored_documents(docs, quality_weights(spark, sf_dir))
    return scores.where(F.col("score") >= QUALITY_THRESHOLD).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of nothing else."""
    cleaned = repeated_lines.remove_repeated_lines(docs)
    left = (F.col("n_lines_removed") == 0) | (F.trim("text") != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark."""
    leaks = benchmark_leaks.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences that mirror its mixture of sources."""
    return mixture_packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=2048, lower=True)


STAGES = [
    ("quality_classifier", good_quality),
    ("line_dedup", without_repeated_lines),
    ("minhash_near_dedup", one_of_each_group),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("mixture_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
