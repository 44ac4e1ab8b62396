"""The corpus jobs over a folder of tables, with their production settings.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgrove.llm import clustering, divergence, embeddings, line_templates, main_text, packing, quality, repeats, sentencepiece_codec, simhash, token_counts, toxicity, warc
from appgrove.llm.workers import share_package
from appgrove.session import work_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, checked against the model's own library."""
    threads = int(spark.sparkContext.getConf().get("spark.task.cpus", "1"))
    return sentencepiece_codec.encoding_report(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"), threads)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict per document, cutoffs learned from the labels."""
    return quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed a context of 4096."""
    return token_counts.document_token_counts(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives in the session's shared folder and read them back."""
    pages = _table(spark, tables_dir, "pages")
    path = f"{work_root(spark)}/archives-{uuid.uuid4().hex}"
    rows = pages.select(F.col("page_id").alias("record_key"), "url", F.col("html").cast("binary").alias("payload"))
    warc.write_archives(rows, path, segment_bytes=16 << 10)
    return warc.read_archives(spark, path).select(
        F.col("record_key").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document's tokens into sequences of 1024."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a lexicon learned from four fifths of the labels."""
    return toxicity.toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    cleaned = line_templates.without_recurring_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return embeddings.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is passages of 200 bytes that also occur elsewhere."""
    return repeats.repeat_report(_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without what surrounds it."""
    return main_text.page_texts(_table(spark, tables_dir, "pages"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings after ten rounds, by exact integer distances."""
    return clustering.clustered(_table(spark, tables_dir, "embeddings"))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the vocabulary of each source differs from its language's and from other sources'."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
