"""Exact global row numbers and tiles without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition key moves every
row to one task. Here the rows are range-partitioned on the full ordering
(which must end in a unique key, so the order is total), numbered inside
each partition, and shifted by the running count of the partitions before
them. The per-partition counts form a table with one row per partition, so
broadcasting it is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.writers import storage_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def add_global_row_number(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "row_number",
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
    total_out: str | None = None,
) -> DataFrame:
    """Add ``out`` = 1..N in ``order`` (optionally restarting per ``partition_by`` group).

    ``order`` must make the order total (end it with a unique id). The range-partitioned,
    numbered rows are checkpointed to the session's checkpoint folder so that the partition
    counts and the rows they shift always come from the same partitioning.
    When ``total_out`` is given it receives N (the group's size when ``partition_by`` is set).
    """
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order)
    n = _partition_count(df, num_partitions)
    storage_root(df.sparkSession)  # checkpoints go to the shared checkpoint folder
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rank_mid", F.monotonically_increasing_id())
        .withColumn("_rank_part", F.shiftright("_rank_mid", _LOCAL_BITS))
        .withColumn("_rank_local", F.col("_rank_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_rank_mid")
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_n"))
    # one row per partition: a global window here is bounded by the partition count
    offsets = counts.select(
        "_rank_part",
        F.coalesce(
            F.sum("_rank_n").over(
                Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rank_offset"),
        F.sum("_rank_n").over(Window.partitionBy()).alias("_rank_total"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_rank_part").withColumn(
        out, (F.col("_rank_offset") + F.col("_rank_local") + F.lit(1)).cast("long")
    )
    if partition_by:
        starts = ranked.groupBy(*partition_by).agg(
            F.min(out).alias("_rank_start"), F.count(F.lit(1)).alias("_rank_group_n")
        )
        ranked = ranked.join(starts, [ranked[c].eqNullSafe(starts[c]) for c in partition_by])
        for c in partition_by:
            ranked = ranked.drop(starts[c])
        ranked = ranked.withColumn(out, (F.col(out) - F.col("_rank_start") + 1).cast("long"))
        ranked = ranked.withColumn("_rank_total", F.col("_rank_group_n"))
        ranked = ranked.drop("_rank_start", "_rank_group_n")
    if total_out:
        ranked = ranked.withColumn(total_out, F.col("_rank_total").cast("long"))
    return ranked.drop("_rank_part", "_rank_local", "_rank_offset", "_rank_total")


def add_rankings(df: DataFrame, key: str, rankings: dict[str, tuple[str | None, str]]) -> DataFrame:
    """Add one row number per ranking: ``{name: (group or None, value)}``, by value descending, then by ``key``.

    Groups and values are SQL expressions. ``key`` must be unique. All rankings are numbered in a single pass over narrow rows (ranking, group, value, key),
    however wide ``df`` is, and then meet the rows of ``df`` once. NULL values come last.
    """
    entries = [
        F.struct(F.lit(name).alias("_ranking"), F.expr(group or "null").cast("string").alias("_group"), F.expr(value).cast("double").alias("_value"))
        for name, (group, value) in rankings.items()
    ]
    narrow = df.select(key, F.inline(F.array(*entries)))
    order = [F.col("_value").desc_nulls_last(), F.col(key).asc()]
    numbered = add_global_row_number(narrow, order, out="_number", partition_by=["_ranking", "_group"])
    ranks = numbered.groupBy(key).agg(*[F.max(F.when(F.col("_ranking") == name, F.col("_number"))).alias(name) for name in rankings])
    return df.join(ranks, key)


def ntile_of(row_number: Column, total: Column, tiles: int) -> Column:
    """``ntile(tiles)`` from a 1-based row number and the row count.

    The first ``total mod tiles`` tiles hold one extra row, as SQL ``ntile`` does.
    """
    k = F.lit(tiles)
    size = F.floor(total / k)
    rem = total - size * k
    big = size + 1
    head = rem * big
    in_head = F.floor((row_number - 1) / big) + 1
    in_tail = rem + F.floor((row_number - 1 - head) / F.nullif(size, F.lit(0))) + 1
    return F.when(row_number <= head, in_head).otherwise(in_tail).cast("long")


def add_ntile(
    df: DataFrame,
    order: Sequence[Column],
    tiles: int,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = ``ntile(tiles)`` over a global ``order`` (which must be total)."""
    ranked = add_global_row_number(
        df, order, out="_tile_rn", num_partitions=num_partitions, total_out="_tile_n"
    )
    return ranked.withColumn(out, ntile_of(F.col("_tile_rn"), F.col("_tile_n"), tiles)).drop(
        "_tile_rn", "_tile_n"
    )
