"""Compress vectors to short codes: each part of a vector becomes the number of the nearest entry in that part's
codebook. Codebooks are fitted exactly over all rows; metric trees, built once, save most comparisons in each round."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm import ball_trees
from shoplens.llm.groups import attach

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components from this size on count as not finite: squared distances would not fit 64 bits.
LIMIT = 65_536.0
#: Vectors that share their trees; more would only need more memory.
BLOCK = 16_384


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(vec_id, label, vector) with components as whole numbers, for vectors that have only finite ones."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    return vectors.where(finite & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix of the smallest integer type that holds them."""
    values = column.flatten().to_numpy()
    return values.astype(np.result_type(np.min_scalar_type(values.min()), np.min_scalar_type(values.max()), np.int16)).reshape(-1, width)


def _plant(width: int):
    """Rows to blocks: ids, labels and a tree for each part."""

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        matrix = _matrix(rows["vector"].combine_chunks(), width)
        trees = [tuple(ball_trees.build(part)) for part in np.split(matrix, PARTS, axis=1)]
        ids = pa.RecordBatch.from_arrays([rows[c].combine_chunks() for c in ("vec_id", "label")], ["vec_id", "label"])
        return pa.RecordBatch.from_pydict({"block": [pickle.dumps((ids, trees), protocol=5)]})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            while size + batch.num_rows >= BLOCK:
                yield block([*held, batch.slice(0, BLOCK - size)])
                batch, held, size = batch.slice(BLOCK - size), [], 0
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
        if held:
            yield block(held)

    return work


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[ball_trees.Tree]]]:
    for batch in batches:
        for value in batch["block"]:
            ids, trees = pickle.loads(value.as_buffer())
            yield ids, [ball_trees.Tree(*tree) for tree in trees]


def _refit(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moves to the mean of its parts, rounded down; unused entries stay.

    Tasks send one sum per part, entry and block; those are added up before 128 rows reach the driver.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, trees in _blocks(batches):
            found = [ball_trees.nearest(tree, book)[1:] for tree, book in zip(trees, books)]
            part, entry = np.indices(books.shape[:2]).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({
                "part": part, "entry": entry, "n": np.concatenate([counts for _, counts in found]), "sums": list(np.concatenate([sums for sums, _ in found]))})

    sums = blocks.mapInArrow(work, "part long, entry long, n long, sums array<long>").where("n > 0")
    totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(books.shape[2])))
    books = books.copy()
    for row in totals.collect():
        books[row.part, row.entry] = [value // row.n for value in row[3:]]
    return books


def _encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error) of every vector."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, trees in _blocks(batches):
            codes, error = np.empty((ids.num_rows, PARTS), np.uint8), np.zeros(ids.num_rows, np.int64)
            for part, (tree, book) in enumerate(zip(trees, books)):
                owner = ball_trees.nearest(tree, book)[0]
                error += ((tree.points.astype(np.int64) - book[owner]) ** 2).sum(axis=1)[tree.row_points]
                codes[:, part] = owner[tree.row_points]
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(work, "vec_id long, label string, code string, error long")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    The first is (vec_id, code, error, label_error): two hex digits per part, the squared distance between the vector
    and its entries, and its sum over the rows with the same label, null being a label too. The codebooks start with
    the vectors of the smallest ids. Left out are vectors that are null or empty, those with components that are
    null, not finite or of ``LIMIT`` and more, and those of another length than that of the smallest id. Repeated
    rows stay. No vectors give no codes and no entries. The length must be a multiple of ``PARTS``.
    """
    rows = whole_numbers(vectors, id_col, vector_col, label_col)
    first = rows.orderBy("vec_id", "vector").first()
    width = len(first.vector) if first else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    rows = rows.where(F.size("vector") == width)
    start = np.array([r.vector for r in rows.orderBy("vec_id", "vector").limit(ENTRIES).collect()], np.int64).reshape(-1, width)
    books = np.stack(np.split(start, PARTS, axis=1))
    blocks = rows.mapInArrow(_plant(width), "block binary").checkpoint()
    for _ in range(ROUNDS if len(start) else 0):
        books = _refit(blocks, books)
    # null labels get a key of their own, since a null never meets another one in a join
    codes = _encode(blocks, books).withColumn("label", F.coalesce(F.concat(F.lit("="), "label"), F.lit(""))).checkpoint()
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("group_size"))
    return attach(codes, labels, ["label"]).select("vec_id", "code", "error", "label_error"), books


def numbers(books: np.ndarray) -> str:
    """All components of the codebooks in order, joined by commas."""
    return ",".join(map(str, books.reshape(-1)))
