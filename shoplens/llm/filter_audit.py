"""How filters on documents interact: what each removes at each step, in every order in which they could run.

Orders are numbered alphabetically. All orders that begin alike then lie side by side, so the documents that fail the
same filters are removed at a given step in a few runs of neighbouring orders. Their count is added where a run
begins and taken off where it ends; sums along the numbers give the result for every order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text import bind

WHITE_SPACE = r"[ \t-\r]+"
#: The filters in alphabetical order; a filter's place is its bit.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
COUNTS = ("documents", "good", "toxic")


def failed_filters(text: Column) -> Column:
    """Bits of the filters that a text fails by itself: A few words, B repeated words, C capitals, D symbols."""
    text = F.coalesce(text, F.lit(""))
    words = bind(F.array_remove(F.split(text, WHITE_SPACE), ""), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("kinds")))
    tests = lambda w: (
        w["n"] < 200, 100 * w["kinds"] < 50 * w["n"],
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 3 * F.length(text), text.rlike("[#$%&*|]"))
    return bind(words, lambda w: sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(tests(w))), F.lit(0)))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic) for each row of ``docs``; ``failed`` has a bit per filter.

    The part is the language, empty for null. Filter E fails a text that a smaller doc_id has too; rows with the same
    id or none don't count as smaller. Repeated labels of a document hold if one of them does.
    """
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(F.col("text")).alias("own"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
    ).checkpoint()
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("own") + F.when(copy, COPY).otherwise(0)).alias("failed"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))


def removal_runs(filters: str = FILTERS) -> Iterator[tuple[int, int, int, int]]:
    """(failed, step, begin, end): documents with these bits are removed at this step in orders ``begin`` to ``end`` - 1.

    A beginning of an order is followed while it holds no failed filter. The orders with this beginning start at the
    number that its Lehmer code gives: for each place, the unused filters before the chosen one times the orders
    that remain.
    """

    def follow(failed: int, unused: str, begin: int) -> Iterator[tuple[int, int, int, int]]:
        orders = factorial(len(unused) - 1)
        for place, name in enumerate(unused):
            at = begin + place * orders
            if failed >> filters.index(name) & 1:
                yield failed, len(filters) - len(unused) + 1, at, at + orders
            else:
                yield from follow(failed, unused.replace(name, ""), at)

    for failed in range(1, 1 << len(filters)):
        yield from follow(failed, filters, 0)


def audit(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of each order, per part; ``rows`` is as ``judged`` returns it.

    ``filters`` names them by one letter each, alphabetically. Every order and step of a part has a row: ``kept``
    documents after it, ``removed`` ones, ``redundant`` ones that fail its filter and were removed before,
    ``unique_fails`` that fail no other filter, ``good_lost``, ``toxic_lost``, and ``shapley``: all that its filter
    removes, summed over the orders. No rows give no parts.
    """
    spark, orders = rows.sparkSession, factorial(len(filters))
    patterns = rows.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic")).checkpoint()

    runs = spark.createDataFrame(list(removal_runs(filters)), "failed int, step int, begin int, end int")
    change = lambda at, sign: F.struct(F.col(at).alias("number"), *((sign * F.col(c)).alias(c) for c in COUNTS))
    changes = patterns.join(F.broadcast(runs), "failed").select("part", "step", F.inline(F.array(change("begin", 1), change("end", -1))))
    steps = F.sequence(F.lit(1), F.lit(len(filters)))
    nothing = patterns.select("part").distinct().select("part", F.explode(steps).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("number"), *(F.lit(0).cast("long").alias(c) for c in COUNTS))
    along = Window.partitionBy("part", "step").orderBy("number")
    removed = changes.unionByName(nothing).groupBy("part", "step", "number").agg(*(F.sum(c).alias(c) for c in COUNTS)).select(
        "part", "step", "number", *(F.sum(c).over(along).alias(c) for c in COUNTS)).where(F.col("number") < orders)

    names = F.array(*(F.lit("".join(order)) for order in permutations(filters)))
    removed = removed.withColumn("filter_order", F.get(names, F.col("number"))).withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    bits = F.explode(F.array(*(F.struct(F.lit(name).alias("filter"), F.lit(1 << bit).alias("bit")) for bit, name in enumerate(filters))))
    fails = lambda condition, name: F.sum(F.when(condition, F.col("documents")).otherwise(0)).alias(name)
    totals = patterns.select("*", bits.alias("f")).groupBy("part", "f.filter").agg(
        F.sum("documents").alias("all"), fails(F.col("failed").bitwiseAND(F.col("f.bit")) != 0, "fails"), fails(F.col("failed") == F.col("f.bit"), "unique_fails"))
    before = Window.partitionBy("part", "number").orderBy("step")
    return removed.join(totals, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("all") - F.sum("documents").over(before)).alias("kept"), F.col("documents").alias("removed"),
        (F.col("fails") - F.col("documents")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"))
