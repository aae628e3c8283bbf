"""Jobs over the corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import (
    benchmark_leaks,
    embedding_whitening,
    language_id,
    mixture_packing,
    near_duplicates,
    nearest_neighbours,
    quality_classifier,
    repeated_lines,
    token_files,
    tokenizer_alignment,
    web_archives,
)
from topicflow.llm.labelled_pages import labelled_pages
from topicflow.llm.labelled_samples import held_out
from topicflow.llm.main_text import BlockModel, extract_main_texts
from topicflow.sources.tables import read_table
from topicflow.workspace import scratch_path


#: Documents that score lower count as bad.
QUALITY_THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read the files back, and
    give each document's place, length and checksum."""
    folder = scratch_path(spark, "token-files")
    docs = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    ids = token_files.read_token_files(spark, folder)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens that each mirror the
    corpus's mixture of sources; one row per piece of a document."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = mixture_packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=2048, lower=True)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        F.col("queue").alias("source_queue"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word shingles are 80% alike."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"), shingle_words=4, percent=80)


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, word for word or with other values."""
    docs, benchmark = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    return benchmark_leaks.benchmark_leaks(docs, benchmark)


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return repeated_lines.remove_repeated_lines(read_table(spark, sf_dir, "documents"))


def quality_weights(spark: SparkSession, sf_dir: str):
    """A quality model learnt from the labelled documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").where(~held_out(F.col("doc_id")))
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality_classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for quality; one in five is held out from training."""
    scores = quality_classifier.score(read_table(spark, sf_dir, "documents"), quality_weights(spark, sf_dir))
    return scores.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents; one in five is held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as web archives, read the archives back, and give each
    page's payload digest and, for repeated payloads, the page that holds it."""
    folder = scratch_path(spark, "archives")
    web_archives.write_archives(read_table(spark, sf_dir, "pages"), folder, date="2026-01-01T00:00:00Z")
    captures = web_archives.assemble_captures(web_archives.read_archives(spark, folder, with_payload=False))
    revisit = F.col("response.record_type") == "revisit"
    field = web_archives.metadata_field
    return captures.where("response IS NOT NULL").select(
        field("page-id").cast("bigint").alias("page_id"),
        F.when(revisit, field("payload-bytes").cast("bigint")).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("response.declared_digest")).otherwise(F.col("response.payload_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.when(revisit, field("stored-page-id").cast("bigint")).alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every 50th one."""
    table = read_table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = table.where(F.col("vec_id") % 50 == 0).withColumnRenamed("vec_id", "query_id")
    return nearest_neighbours.nearest(table, queries, k=5)


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages, by a model trained on labelled page layouts."""
    texts = extract_main_texts(read_table(spark, sf_dir, "pages"), BlockModel().train(labelled_pages()))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 16 largest uncorrelated components of all embeddings."""
    vectors = embedding_whitening.fixed_point(F.col("embedding")).alias("x")
    return embedding_whitening.whiten(read_table(spark, sf_dir, "embeddings").select("vec_id", vectors), components=16)


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in all documents."""
    docs = read_table(spark, sf_dir, "documents")
    return tokenizer_alignment.align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
