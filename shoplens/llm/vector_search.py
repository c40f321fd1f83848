"""Exact search for the largest inner products. Vectors are kept in blocks of falling length; a block is read
for a query only if its longest vector could still reach the query's tenth score, and inside a block the first
few rotated dimensions plus a Cauchy-Schwarz bound on the rest decide which products are computed in full."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.writers import run_folder

SCALE = 1024
#: Vectors of a block, and queries of a block.
ROWS, QUERIES = 2048, 256
#: The rotation is fitted on so many vectors; it changes how much is pruned, never the result.
SAMPLE = 10_000
BLOCKS = "block long, longest double, ids binary, vectors binary"


def integers(vector: Column) -> Column:
    """floor(1024 * x) of each component; null if the vector or a component is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return F.when(~F.exists(vector, bad), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double")))


def _blocks(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Rows (id, v, length) in blocks of falling length. Shorter vectors are filled with zeros."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                v = np.zeros((part.num_rows, width))
                for k, x in enumerate(part["v"].to_pylist()):
                    v[k, : len(x)] = x
                columns = [[number], [float(np.sqrt((v * v).sum(1).max()))], [part["id"].to_numpy().tobytes()], [v.tobytes()]]
                yield pa.record_batch([pa.array(c) for c in columns[:2]] + [pa.array(c, pa.binary()) for c in columns[2:]], names=["block", "longest", "ids", "vectors"])
                number += 1

    ordered = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    return ordered.select("id", "v").mapInArrow(work, BLOCKS)


def _read(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, np.float64).reshape(len(ids), -1)


def _best(q: int, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of a query, ties to smaller ids; its own row takes no part."""
    other = ids != q
    ids, scores = ids[other], scores[other]
    if len(ids) > k:
        reach = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[reach], scores[reach]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def compare(queries: tuple, items: tuple, least: np.ndarray, turn: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the items that may be among a query's k best; ``least`` holds a score per query
    that k items are known to reach."""
    (qid, q), (xid, x) = queries, items
    head = max(1, q.shape[1] // 4)
    qr, xr = q @ turn, x @ turn
    rest = np.outer(np.linalg.norm(qr[:, head:], axis=1), np.linalg.norm(xr[:, head:], axis=1))
    slack = 1 + 1e-9 * np.outer(np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1))
    may = qr[:, :head] @ xr[:, :head].T + rest + slack >= least[:, None]
    for row in np.flatnonzero(may.any(1)):
        near = np.flatnonzero(may[row])
        scores = x[near] @ q[row]  # whole numbers far below 2^53: exact
        good = scores >= least[row]
        if good.any():
            yield int(qid[row]), *_best(int(qid[row]), xid[near][good], scores[good], k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` the k rows of ``vectors`` with the highest
    integer inner product, itself left out, ties to the smaller id, ranks from 1.

    Components count as floor(1024 * x). Vectors that are null or hold a null or non-finite component take no
    part; of vectors with different lengths the shorter ones end in zeros. Ids name rows: repeated rows with
    one id may each appear. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    usable = lambda df: df.select(F.col(id_col).cast("long").alias("id"), integers(F.col(vector_col)).alias("v")).where("id is not null and v is not null").withColumn(
        "length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))
    items, asked = usable(vectors), usable(queries)
    schema = "query_id long, vec_id long, score long"
    width = items.agg(F.max(F.size("v"))).first()[0]
    width = max(width or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0)
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    folder = run_folder(spark, "vectors")
    _blocks(items, ROWS, width).write.parquet(f"{folder}/items")
    stored = spark.read.parquet(f"{folder}/items")
    count = stored.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = [r["v"] + [0.0] * (width - len(r["v"])) for r in items.select("v").limit(SAMPLE).collect()]
    turn = np.linalg.svd(np.array(sample).T @ np.array(sample))[0]
    longest = stored.orderBy(F.desc("longest"), "block").limit(1).first()
    first_ids, first_vectors = bytes(longest["ids"]), bytes(longest["vectors"])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A score per query that k vectors of the longest block reach, and the length below which no vector can."""
        xid, x = _read(first_ids, first_vectors)
        for batch in batches:
            least, needs = [], []
            for ids, vecs in zip(batch["ids"].to_pylist(), batch["vectors"].to_pylist()):
                qid, q = _read(ids, vecs)
                scores = np.where(qid[:, None] == xid[None, :], -np.inf, q @ x.T)
                low = np.partition(scores, -k, axis=1)[:, -k] if len(xid) >= k else np.full(len(qid), -np.inf)
                size = np.linalg.norm(q, axis=1)
                need = np.where(low > 0, (low - 1) / np.maximum(size, 1e-9), -1.0)
                least.append(low.tobytes())
                needs.append(float(need.min()))
            yield pa.record_batch([batch["ids"], batch["vectors"], pa.array(least, pa.binary()), pa.array(needs)], names=["qids", "queries", "least", "need"])

    groups = -(-count // 8)
    asked = _blocks(asked, QUERIES, width).select("ids", "vectors").mapInArrow(begin, "qids binary, queries binary, least binary, need double")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    placed = stored.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                r = {c: batch[c][row].as_py() for c in batch.schema.names}
                found = list(compare(_read(r["qids"], r["queries"]), _read(r["ids"], r["vectors"]), np.frombuffer(r["least"]), turn, k))
                q = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
                ids, scores = (np.concatenate([f[i] for f in found] or [[]]).astype(np.int64) for i in (1, 2))
                yield pa.record_batch([pa.array(q), pa.array(ids), pa.array(scores)], names=["query_id", "vec_id", "score"])

    pairs = asked.join(placed, "part").where("longest >= need").select("qids", "queries", "least", "ids", "vectors")
    found = pairs.mapInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
