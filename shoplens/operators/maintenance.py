"""Incremental maintenance as DataFrame transformations: keyed upserts, schema sync,
and order sequences that continue from stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.functions import elapsed_days
from shoplens.functions.expressions import MONEY
from shoplens.operators.orders import order_labels, order_sequence, running_total, segment_at_order


def assert_unique_keys(batch: DataFrame, key: Sequence[str] | str) -> None:
    """Reject a batch that holds a key twice: an upsert would keep both rows."""
    keys = [key] if isinstance(key, str) else list(key)
    dup = batch.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"batch holds duplicate keys, e.g. {dup[0].asDict()}")


def keyed_upsert(target: DataFrame, batch: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Batch rows replace target rows with the same key; new keys are added; nothing is deleted."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def schema_sync(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Give the target the batch's columns and types, in the batch's order.

    New columns are NULL on old rows, removed ones are dropped, changed types are cast.
    """
    have = set(target.columns)
    return target.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in batch.schema.fields
        ]
    )


SEED_COLUMNS = ("order_date", "order_id", "customer_order_number", "customer_running_total", "order_total")


def sequence_seeds(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """For each buyer of ``rebuilt`` orders, the last stored order before the first of them (one row per buyer).

    Stored versions of the rebuilt orders themselves don't count, wherever they stand. ``max_by`` combines map-side,
    so a buyer with a long history costs one partial row per task rather than a sort of the whole history.
    """
    place = F.struct("order_date", "order_id")
    starts = rebuilt.groupBy("user_id").agg(F.min(place).alias("_start"))
    earlier = stored.select("user_id", *SEED_COLUMNS).join(starts, "user_id").where(place < F.col("_start"))
    earlier = earlier.join(rebuilt.select("order_id"), "order_id", "left_anti")
    last = F.max_by(F.struct(*SEED_COLUMNS), place)
    return earlier.groupBy("user_id").agg(last.alias("_seed"))


def continue_sequence(rollup: DataFrame, seeds: DataFrame | None, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Order sequence columns for a slice of orders, continuing each buyer's stored history.

    The slice is numbered by itself, then each buyer's seed is added. With no seeds the sequence restarts inside the
    slice (what a slice-only window gives).
    """
    seq = order_sequence(rollup)
    if seeds is not None:
        number, before = F.col("customer_order_number"), F.col("_seed.customer_running_total").cast(MONEY)
        first, so_far = number == 1, F.coalesce(F.col("_seed.customer_order_number"), F.lit(0)) + number
        previous_date = F.when(first, F.col("_seed.order_date")).otherwise(F.col("previous_order_date"))
        seq = seq.join(seeds, "user_id", "left").withColumns(
            {
                "customer_order_number": so_far,
                "customer_running_orders": so_far,
                "customer_running_total": running_total(before, F.col("customer_running_total").cast(MONEY)).cast("double"),
                "previous_order_date": previous_date,
                "previous_order_value": F.when(first, F.col("_seed.order_total")).otherwise(F.col("previous_order_value")),
                "days_since_previous_order": elapsed_days(previous_date, F.col("order_date")),
            }
        ).drop("_seed")
    return seq.transform(lambda d: segment_at_order(d, cfg)).transform(lambda d: order_labels(d, cfg))
