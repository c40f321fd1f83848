"""Exact copies by chunk recipes. Texts are cut where their content says so, equal chunks get one verified identifier,
and documents are equal when their ordered lists of identifiers are. A task sends each different chunk once, so long
documents that repeat don't travel again and again. Everything is a built-in expression of the text column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.groups import attach

#: A chunk has 64 characters at least and ends between an "s" and a word in a to c, or after 4,096 characters. Such
#: places depend on the text around them only, so the same passage gives the same chunks wherever it stands.
CHUNKS = r"(?s).{64,4096}?(?<=s)\s(?=[a-cA-C])|.{1,4096}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give it back. A null or empty text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(CHUNKS), F.lit(0))


def fingerprint(chunk: Column, seed: int) -> Column:
    """128 bits of a chunk as two numbers; another seed gives other ones."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def chunk_store(texts: DataFrame, seed: int = 0, identify: Callable[[Column, int], Column] = fingerprint, text_col: str = "text") -> DataFrame:
    """(id, chunk): every different chunk of the texts once."""
    return texts.select(F.explode(chunks(F.col(text_col))).alias("chunk")).select(identify(F.col("chunk"), seed).alias("id"), "chunk").distinct()


def verified_seed(texts: DataFrame, identify: Callable[[Column, int], Column] = fingerprint, text_col: str = "text") -> int:
    """The first seed under which no two different chunks share an identifier. The chunks themselves are compared."""
    seed = 0
    while chunk_store(texts, seed, identify, text_col).groupBy("id").count().where("count > 1").head(1):
        seed += 1
    return seed


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", identify: Callable[[Column, int], Column] = fingerprint
) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    Of rows with equal texts, the one with the largest id is kept, and ``keep_id`` names it. Of repeated rows with that
    id, one is kept; a null id is the smallest. A null text is an empty one, and empty texts are copies of each other.
    """
    seed = verified_seed(docs, identify, text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
        F.transform(chunks(F.col(text_col)), lambda chunk: identify(chunk, seed)).alias("recipe"),
    ).checkpoint()
    groups = rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return attach(rows, groups, ["recipe"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
