"""Row-level cleaning jobs: keep the newest row per key, and mark orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_recency(df: DataFrame, key: str, ts: str, tie: str) -> DataFrame:
    """Keep the row with the latest ``ts`` per non-NULL ``key`` (NULL ``ts`` oldest, ties by smaller ``tie``).

    Rows with a NULL key pass through. The newest row per key is found with a
    ``max_by`` aggregate, which combines map-side, so a key repeated on a third of
    all rows never needs one task to sort all of them.
    """
    keyed = df.where(F.col(key).isNotNull())
    order = F.struct(F.col(ts).isNotNull(), F.col(ts), -F.col(tie))
    newest = keyed.groupBy(key).agg(F.max_by(F.struct(*df.columns), order).alias("_row")).select("_row.*")
    return newest.select(*df.columns).unionByName(df.where(F.col(key).isNull()))


def mark_orphans(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Add ``is_orphan``: the child's key matches no parent row (a NULL key is an orphan too).

    The parent keys are deduplicated before the join, so the join never multiplies
    child rows.
    """
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct().withColumn(
        "_found", F.lit(True)
    )
    return child.join(keys, col, "left").withColumn("is_orphan", F.col("_found").isNull()).drop("_found").select(
        *child.columns, "is_orphan"
    )


def split_orphans(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split marked rows into (clean, quarantined)."""
    return marked.where(~F.col("is_orphan")), marked.where(F.col("is_orphan"))
