"""Prepare a text corpus for training: quality rules, near duplicates, repeated passages, secrets, packing.

Each stage takes (spark, docs, tables folder) and returns a table; what it returns is stored and is the next
stage's ``docs``. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import packing, passages, quality_rules, secret_scan, shingle_join
from shoplens.sources.writers import run_folder


def _sized(docs: DataFrame) -> DataFrame:
    """Bring the stated length of changed texts up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    return quality_rules.keep_good(docs)


def duplicate_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    Where ids are missing or repeated, rows are numbered first and compared by their numbers, so no text is lost for
    the sake of its id, and the first row of a group stays.
    """
    key = "doc_id"
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").head(1):
        key = max(docs.columns, key=len) + "_row"
        folder = run_folder(spark, "numbered")
        docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
        docs = spark.read.parquet(folder)
    firsts = shingle_join.near_duplicates(docs, id_col=key).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    kept = docs.join(firsts, key, "left_semi")
    return kept if key == "doc_id" else kept.drop(key)


def passage_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return _sized(passages.cut_passages(docs, passages.repeated_passages(docs)))


def secret_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    return _sized(docs.withColumn("text", secret_scan.redact(F.col("text"))))


def packing_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences: the pieces of documents with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", duplicate_stage),
    ("repeated passages", passage_stage),
    ("secrets", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
