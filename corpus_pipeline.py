"""Cleans a corpus of documents and packs what is left into training sequences.

``run`` applies the stages in order. Each works on all that the stage before it kept.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgrove.llm import line_templates, packing, quality, repeats, simhash
from appgrove.llm.workers import share_package
from appgrove.session import work_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines whose template recurs across documents."""
    return _with_length(line_templates.without_recurring_lines(docs).select(*docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near-duplicates.

    Rows are told apart by id and text, so rows with a null or repeated id count as
    documents of their own. Of rows equal in both, one stays. A null text is an empty one.
    """
    share_package(spark)
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    ids = keyed.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id").distinct(), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = ids.groupBy("component_id").agg(first.alias("_row")).select("_row")
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def repeat_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has."""
    share_package(spark)
    return _with_length(repeats.without_repeats(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in sequences of 1024."""
    share_package(spark)
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _with_length(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("repeat_dedup", repeat_dedup),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored in the shared folder."""
    root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
