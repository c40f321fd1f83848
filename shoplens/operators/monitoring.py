"""Column health monitoring: metrics per time bucket, anomaly scores and threshold sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["table_name", "column_name", "metric_name"]
THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5)


def monitor_metrics(
    df: DataFrame, table: str, ts: str, columns: Sequence[str], bucket: str = "1 day", dimensions: Sequence[str] = ()
) -> DataFrame:
    """Long table of metrics per time bucket: row count, and NULL count, min, max, mean per column.

    With ``dimensions``, every metric also comes per value of each of them, with the dimension's name in ``dimension``
    and the value, which can be NULL, in ``dimension_value``; the totals have NULL in both. One aggregation computes
    all of it (partial aggregation runs map-side), and its wide rows are then unpivoted.
    """
    aggs = [F.count(F.lit(1)).cast("double").alias("_rows")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).cast("double").alias(f"_{c}_null_count"),
            F.min(c).cast("double").alias(f"_{c}_min"),
            F.max(c).cast("double").alias(f"_{c}_max"),
            F.avg(c).cast("double").alias(f"_{c}_mean"),
        ]
    rows = df.withColumn("bucket_start", F.window(ts, bucket).start)
    named = []
    if dimensions:
        groups = [["bucket_start"], *(["bucket_start", d] for d in dimensions)]
        in_use = {d: F.col(f"_by_{d}") == 0 for d in dimensions}
        wide = rows.groupingSets(groups, "bucket_start", *dimensions).agg(*aggs, *[F.grouping(d).alias(f"_by_{d}") for d in dimensions])
        named = [F.coalesce(*[F.when(used, F.lit(d)) for d, used in in_use.items()]).alias("dimension"),
                 F.coalesce(*[F.when(used, F.col(d).cast("string")) for d, used in in_use.items()]).alias("dimension_value")]
    else:
        wide = rows.groupBy("bucket_start").agg(*aggs)
    entries = [F.struct(F.lit("*").alias("column_name"), F.lit("row_count").alias("metric_name"),
                        F.col("_rows").alias("metric_value"))]
    for c in columns:
        for m in ("null_count", "min", "max", "mean"):
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(m).alias("metric_name"),
                                    F.col(f"_{c}_{m}").alias("metric_value")))
    return wide.select("bucket_start", F.lit(table).alias("table_name"), *named, F.inline(F.array(*entries)))


def column_health_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily health of order ``num_of_item`` and line ``sale_price``, bucketed by creation time."""
    return monitor_metrics(orders, "shop_orders", "created_at", ["num_of_item"]).unionByName(
        monitor_metrics(items, "shop_order_items", "created_at", ["sale_price"])
    )


def column_metrics_by_dimension(orders: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """The same for each order status, and for the age of new accounts for each sign-up channel."""
    parts = [
        monitor_metrics(orders, "shop_orders", "created_at", ["num_of_item"], dimensions=["status"]),
        monitor_metrics(items, "shop_order_items", "created_at", ["sale_price"], dimensions=["status"]),
        monitor_metrics(users, "shop_users", "created_at", ["age"], dimensions=["traffic_source"]),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("dimension").isNotNull())


def anomaly_scores(
    metrics: DataFrame, training_buckets: int = 14, threshold: float = 3.0, series: Sequence[str] = SERIES,
    bucket: str = "bucket_start", value: str = "metric_value",
) -> DataFrame:
    """z-score of each value against the preceding ``training_buckets`` values of its series.

    A series holds one row per bucket, so each window partition is bounded by the
    number of buckets, not by the monitored table's size.
    """
    w = Window.partitionBy(*series).orderBy(bucket).rowsBetween(-training_buckets, -1)
    v = F.col(value)
    scored = metrics.withColumns(
        {
            "training_avg": F.avg(v).over(w),
            "training_stddev": F.stddev_samp(v).over(w),
            "training_set_size": F.count(v).over(w).cast("long"),
        }
    )
    score = F.try_divide(v - F.col("training_avg"), F.nullif(F.col("training_stddev"), F.lit(0.0)))
    return scored.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("anomaly_score")) > threshold, F.lit(False))
    )


def anomaly_sensitivity(scores: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """For each series' latest bucket, which thresholds its absolute score exceeds."""
    latest = scores.groupBy(*SERIES).agg(
        F.max_by(F.struct("bucket_start", "anomaly_score"), F.col("bucket_start")).alias("_last")
    )
    out = latest.select(*SERIES, "_last.bucket_start", "_last.anomaly_score")
    for t in thresholds:
        name = "exceeds_" + f"{t:.1f}".replace(".", "_")
        out = out.withColumn(name, F.coalesce(F.abs(F.col("anomaly_score")) > t, F.lit(False)))
    return out



VOLUME_SERIES = ["table_name", "dimension", "dimension_value"]


def dimension_volumes(df: DataFrame, table: str, key: str, ts: str, dimensions: Sequence[str]) -> DataFrame:
    """Distinct keys per dimension value and UTC day, with 0 for silent days.

    A value's series runs from its first day to the table's latest day. NULL is a value of its own, so the
    zeros are added to the counts rather than joined to them.
    """
    entries = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions])
    rows = df.select(F.to_date(ts).alias("day"), F.col(key).alias("_key"), F.inline(entries))
    counts = rows.groupBy("dimension", "dimension_value", "day").agg(F.count_distinct("_key").alias("row_count"))
    latest = df.agg(F.max(F.to_date(ts))).scalar()
    silent = counts.groupBy("dimension", "dimension_value").agg(F.min("day").alias("_first")).select(
        "dimension", "dimension_value", F.explode(F.sequence("_first", latest)).alias("day"), F.lit(0).cast("long").alias("row_count"))
    return counts.unionByName(silent).groupBy(F.lit(table).alias("table_name"), "dimension", "dimension_value", "day").agg(
        F.sum("row_count").alias("row_count"))


def volume_anomalies(volumes: DataFrame, training_days: int = 14, threshold: float = 3.0) -> DataFrame:
    """Daily volumes scored against the days before, to see values that surge or fall silent."""
    scored = anomaly_scores(volumes, training_days, threshold, VOLUME_SERIES, "day", "row_count")
    return scored.drop("training_set_size")
