"""Type-2 product history: versions with ``[valid_from, valid_to)`` validity.

Any number of extracts is applied in one pass: a product's rows are numbered by extract, runs of extracts that hold the
product are told apart, and versions start inside them. Open versions of the stored history take part as rows before
the first extract; closed ones pass through untouched. Repeating a run with the same input and time changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoplens.functions import safe_div
from shoplens.sources.schemas import struct_of

TRACKED_COLUMNS = ("cost", "retail_price", "category", "brand", "product_name")
SNAPSHOT_COLUMNS = (
    "product_id", "product_name", "category", "brand", "cost", "retail_price", "department", "sku",
    "distribution_center_id",
)
SNAPSHOT_SCHEMA = struct_of(
    "product_id BIGINT, product_name STRING, category STRING, brand STRING, cost DOUBLE, retail_price DOUBLE, "
    "department STRING, sku STRING, distribution_center_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP"
)
UPDATED_AT_COLUMNS = ("product_id", "product_name", "category", "brand", "cost", "retail_price", "updated_at")
UPDATED_AT_SCHEMA = struct_of(
    "product_id BIGINT, product_name STRING, category STRING, brand STRING, cost DOUBLE, retail_price DOUBLE, "
    "updated_at TIMESTAMP, valid_from TIMESTAMP, valid_to TIMESTAMP"
)


def catalogue_rows(products: DataFrame) -> DataFrame:
    """Raw catalogue rows renamed to history columns, one row per product and, in extracts, per extract time."""
    taken_at = [F.col("extracted_at").alias("_as_of")] if "extracted_at" in products.columns else []
    return products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category", "brand", "cost",
        "retail_price", "department", "sku", "distribution_center_id", *taken_at,
    ).dropDuplicates(["product_id", *(["_as_of"] if taken_at else [])])


def _apply(
    history: DataFrame,
    rows: DataFrame,
    times: Sequence[datetime],
    key: str,
    begins: Callable[[WindowSpec], Column],
    time: str,
    close_deleted: bool = True,
) -> DataFrame:
    """``history`` after the extracts taken at ``times`` (ascending), whose rows carry their time as ``_as_of``.

    ``begins`` says which rows start a version, given a window over the rows of one product in one run of extracts
    that hold it; ``time`` is the column that a version starts at. Versions end where the next one starts, or at the
    first extract without the product.
    """
    cols = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    spark = history.sparkSession
    # one row per extract
    runs = spark.createDataFrame(
        [(i + 1, t, later) for i, (t, later) in enumerate(zip(times, [*times[1:], None]))], "_run int, _as_of timestamp, _next timestamp")
    new = rows.join(F.broadcast(runs), "_as_of").withColumn("_starts_at", F.col(time)).select(*cols, "_run", "_next", "_starts_at")
    is_open = F.col("valid_to").isNull()
    held = history.where(is_open).select(
        *cols, F.lit(0).alias("_run"), F.lit(times[0]).cast("timestamp").alias("_next"), F.col("valid_from").alias("_starts_at"))
    # a product has one row per extract, so these windows are bounded by the number of extracts
    by_key = Window.partitionBy(key).orderBy("_run")
    absent = F.coalesce(F.col("_run") != F.lag("_run").over(by_key) + 1, F.lit(False)) if close_deleted else F.lit(False)
    present = held.unionByName(new).withColumn("_gap", absent.cast("int")).withColumn("_stay", F.sum("_gap").over(by_key))
    stay = Window.partitionBy(key, "_stay").orderBy("_run")
    whole = stay.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = present.withColumn("_begins", begins(stay)).withColumns(
        {
            "_replaced": F.min(F.when(F.col("_begins"), F.col("_starts_at"))).over(stay.rowsBetween(1, Window.unboundedFollowing)),
            "_left": F.last("_next").over(whole) if close_deleted else F.lit(None).cast("timestamp"),
        }
    )
    versions = marked.where("_begins").select(
        *cols, F.col("_starts_at").alias("valid_from"), F.coalesce("_replaced", "_left").alias("valid_to"))
    return history.where(~is_open).unionByName(versions)


def scd2_snapshots(
    history: DataFrame,
    rows: DataFrame,
    times: Sequence[datetime],
    key: str = "product_id",
    check_cols: Sequence[str] = TRACKED_COLUMNS,
    close_deleted: bool = True,
) -> DataFrame:
    """Apply the extracts taken at ``times``; ``rows`` has one row per key and extract, with its time as ``_as_of``.

    A new key opens a version. A NULL-safe change in a checked column closes the open version and opens a new one;
    changes elsewhere are ignored. A key missing from an extract is closed there and reopens if it returns.
    """
    tracked = F.struct(*check_cols)
    begins = lambda stay: (F.row_number().over(stay) == 1) | ~tracked.eqNullSafe(F.lag(tracked).over(stay))
    return _apply(history, rows, times, key, begins, "_as_of", close_deleted)


def scd2_snapshot(history: DataFrame, current: DataFrame, as_of: datetime, **options) -> DataFrame:
    """Apply one snapshot of ``current`` (one row per key), taken at ``as_of``."""
    return scd2_snapshots(history, current.withColumn("_as_of", F.lit(as_of).cast("timestamp")), [as_of], **options)


def history_by_updated_at(history: DataFrame, extracts: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Apply raw catalogue extracts to a history driven by the source's ``updated_at``.

    Rows with NULL ``updated_at`` change nothing. A later ``updated_at`` closes the open version at that time and opens
    a new one from it, even with no visible change. An open product missing from an extract is closed at its time.
    """
    rows = extracts.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "category", "brand", "cost",
        "retail_price", "updated_at", F.col("extracted_at").alias("_as_of"),
    ).dropDuplicates(["product_id", "_as_of"])

    def begins(stay: WindowSpec) -> Column:
        latest = F.max("updated_at").over(stay.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(F.col("updated_at") > latest, F.col("updated_at").isNotNull())

    return _apply(history, rows, times, "product_id", begins, "updated_at")


def catalogue_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """Each product's tracked attributes as they stood at ``at``."""
    t = F.lit(at).cast("timestamp")
    live = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(live).select(
        "product_id", "product_name", "category", "brand", "cost", "retail_price", "valid_from"
    )


def price_change_log(history: DataFrame) -> DataFrame:
    """Every list-price change between consecutive versions of a product (gaps do not break pairs)."""
    by_product = Window.partitionBy("product_id").orderBy("valid_from")
    old = F.lag("retail_price").over(by_product)
    has_prev = F.lag("valid_from").over(by_product).isNotNull()
    pairs = history.select(
        "product_id", F.col("valid_from").alias("changed_at"), old.alias("old_price"),
        F.col("retail_price").alias("new_price"), has_prev.alias("_has_prev"),
    )
    return pairs.where(F.col("_has_prev") & ~F.col("old_price").eqNullSafe(F.col("new_price"))).select(
        "product_id", "changed_at", "old_price", "new_price",
        safe_div(F.col("new_price") - F.col("old_price"), F.col("old_price")).alias("change_pct"),
    )
