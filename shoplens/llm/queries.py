"""Entry points over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import exact_copies, filter_audit, licences, packing, quality_rules, secret_scan, shingle_join, toxicity
from shoplens.llm import vector_codes, vector_search, word_bpe


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    rows = quality_rules.ledger(documents(spark, tables))
    base = quality_rules.passes(F.col("failures"), "base")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select(
        "doc_id", *(F.col(f"measurements.{n}").alias(n) for n in names),
        (~base).alias("base_failed"), quality_rules.passes(F.col("failures"), "v1").alias("kept"), "failures",
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as pieces of training sequences of at most 2,048 tokens, with a checksum of each piece."""
    pieces = packing.pack(documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded, as digests of both."""
    rows = word_bpe.encode(documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    gaps = F.length(F.col("token_ids")) - F.length(F.replace("token_ids", F.lit(" "), F.lit("")))
    return rows.select(
        "doc_id", F.when(F.col("token_ids") == "", 0).otherwise(gaps + 1).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts and places of those in plain sight, and the places of all."""
    rows = secret_scan.find_secrets(documents(spark, tables))
    plain = F.filter("findings", lambda f: f["depth"] == 0)
    places = lambda found: F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, secret_scan.KINDS), F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices found in the documents, with their places."""
    return licences.find_licences(documents(spark, tables))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document. A quarter of the ids is held out: their labels are never learnt from."""
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 4 == 2
    docs = documents(spark, tables)
    model = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out("doc_id")))
    return toxicity.score(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return shingle_join.near_duplicates(documents(spark, tables))


def exact_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the one that stays of those with its text, and how many they are."""
    return exact_copies.find_copies(documents(spark, tables))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five filters remove from the documents of each language, step by step, in all 120 orders."""
    return filter_audit.audit(filter_audit.judged(documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as eight codes of four bits, with its error, that of its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return codes.withColumn("codebooks_sha256", F.sha2(F.lit(vector_codes.numbers(books)), 256))
