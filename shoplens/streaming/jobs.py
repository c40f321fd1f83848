"""Structured Streaming jobs.

Each job reads a raw table as a file stream, keeps its progress in a checkpoint
folder, and writes to stored tables so that a restart resumes without loss or
duplicate output:

* append-only outputs use the file sink, which commits each micro-batch exactly once;
* keyed outputs use ``foreachBatch`` with writes that are idempotent per batch id
  (a replayed batch overwrites its own files) or keyed upserts (a replay rewrites the
  same rows).

Jobs run with ``Trigger.AvailableNow`` by default: they process everything present
and stop, which is how a scheduled incremental run uses a stream. Pass
``trigger={"processingTime": "1 minute"}`` to keep one running.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.operators import clickstream, staging
from shoplens.plans import refresh
from shoplens.plans.models import ShopModels
from shoplens.plans.storage import table_exists, upsert_partitions, write_table
from shoplens.sources import read_source, run_folder
from shoplens.sources.readers import path_kind, table_path, use_utc
from shoplens.sources.schemas import SOURCE_SCHEMAS


#: Folders of the stored sessions; a busy one is still written by several tasks.
SESSION_BUCKETS = 64


def read_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream with its declared schema.

    A table stored as a folder of files streams that folder; a table stored as one
    file streams its parent folder filtered to that file name.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(location, name)
    if path_kind(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if not trigger or trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def _batch_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"batch_id={batch_id:010d}")


# ------------------------------------------------------------------ staged events (append)


def stream_stage_events(
    spark: SparkSession, location: str, out: str, cfg: RunConfig = DEFAULT_CONFIG, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append staged clickstream rows to ``out/stage_events`` as events arrive.

    Staging is row-wise, so each micro-batch is staged on its own; the file sink and the
    checkpoint make every input row land exactly once, also across restarts.
    """
    events = read_stream(spark, location, "web_events", max_files_per_trigger)
    staged = staging.stage_events(events, cfg)
    sink = os.path.join(out, "stage_events")
    writer = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "stage_events"))
        .option("path", sink)
        .outputMode("append")
    )
    _run(writer, trigger)
    return spark.read.parquet(sink)


# ------------------------------------------------------------------ hourly category counts


def stream_event_category_counts(
    spark: SparkSession, location: str, out: str, cfg: RunConfig = DEFAULT_CONFIG, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly event counts and distinct visitors per event category, late events included.

    Each micro-batch stores its own counts per (hour, category, visitor) under its batch id, and
    reading adds the batches up. The stream keeps no state, an event may be as late as it likes, and a
    replayed batch replaces its own counts.
    """
    events = staging.stage_events(read_stream(spark, location, "web_events", max_files_per_trigger), cfg)
    table = os.path.join(out, "event_counts_by_user")

    def store(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "event_timestamp").alias("window_start")
        counts = batch.groupBy(hour, "event_category", "user_id").agg(F.count(F.lit(1)).alias("events"))
        counts.write.mode("overwrite").parquet(_batch_path(table, batch_id))

    writer = events.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoints", "event_counts")).foreachBatch(store)
    _run(writer, trigger)
    return (
        spark.read.parquet(table)
        .groupBy("window_start", "event_category")
        .agg(F.sum("events").cast("long").alias("events"), F.count_distinct("user_id").alias("users"))
    )


# ------------------------------------------------------------------ session rollup


def stream_session_rollup(
    spark: SparkSession, location: str, out: str, cfg: RunConfig = DEFAULT_CONFIG, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-session summaries kept current as events arrive, upserted by ``session_id``.

    Each micro-batch stores its staged events under its batch id, then summarises the sessions that it
    touches again from all stored events. Copies of an event share its id and count once however far
    apart they arrive, no event is too late, and the stream keeps no state.
    """
    events = staging.stage_events(read_stream(spark, location, "web_events", max_files_per_trigger), cfg)
    log, table = os.path.join(out, "session_events"), os.path.join(out, "session_rollup")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        narrow = batch.select(*clickstream.SESSION_COLUMNS)
        clickstream.distinct_events(narrow).write.mode("overwrite").parquet(_batch_path(log, batch_id))
        brought = spark.read.parquet(_batch_path(log, batch_id)).select("session_id")
        if not brought.head(1):
            return
        stored = spark.read.parquet(log).drop("batch_id")
        # an int, as the folder names are read back
        bucket = (F.abs(F.xxhash64("session_id")) % SESSION_BUCKETS).cast("int")
        summary = lambda rows: clickstream.session_summary(rows).withColumn("session_bucket", bucket)
        if not table_exists(spark, table):
            write_table(summary(stored), table, "session_bucket", ("session_id",))
        else:
            rows = summary(stored.join(brought.distinct(), "session_id", "left_semi"))
            upsert_partitions(spark, table, rows, "session_id", "session_bucket", f"{table}__staging/{batch_id}",
                              ("session_id",), check_keys=False)

    writer = events.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoints", "session_rollup")).foreachBatch(upsert)
    _run(writer, trigger)
    if not table_exists(spark, table):  # no event had a session yet
        return clickstream.session_summary(staging.stage_events(spark.createDataFrame([], SOURCE_SCHEMAS["web_events"]), cfg))
    return spark.read.parquet(table).drop("session_bucket")


# ------------------------------------------------------------------ arrival freshness


def stream_freshness_monitor(
    spark: SparkSession, location: str, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, late_seconds: int = 3600,
) -> DataFrame:
    """Per arrival hour: events received, the largest delay and events later than ``late_seconds``.

    All three are mergeable (count, max, count), so they live in streaming state and
    each micro-batch upserts the hours it changed. Every row counts, repeats included.
    """
    raw = read_stream(spark, location, "web_events", max_files_per_trigger)
    delay = F.timestamp_diff("SECOND", F.col("created_at"), F.col("loaded_at"))
    hourly = raw.groupBy(F.date_trunc("hour", "loaded_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max(delay).alias("max_delay_seconds"),
        F.count_if(delay > late_seconds).alias("late_events"),
    )
    table = os.path.join(out, "arrival_freshness")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("arrival_day", refresh.partition_value("arrival_hour"))
        if not table_exists(spark, table):
            write_table(rows, table, "arrival_day")
        else:
            upsert_partitions(spark, table, rows, "arrival_hour", "arrival_day", f"{table}__staging/{batch_id}")

    writer = (
        hourly.writeStream.outputMode("update")
        .option("checkpointLocation", os.path.join(out, "_checkpoints", "arrival_freshness"))
        .foreachBatch(upsert)
    )
    _run(writer, trigger)
    return spark.read.parquet(table).select("arrival_hour", "events", "max_delay_seconds", "late_events")


# ------------------------------------------------------------------ order-line quarantine


QUARANTINE_REASONS = ("missing_order", "missing_product", "invalid_price", "extreme_price")


def quarantine_reason(items: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Add ``reason`` (first that applies) and ``is_quarantined`` to order lines."""
    marked = items.join(order_keys.withColumn("_order_found", F.lit(True)), "order_id", "left")
    price = F.col("sale_price")
    reason = (
        F.when(F.col("_order_found").isNull(), F.lit("missing_order"))
        .when(F.col("product_id").isNull(), F.lit("missing_product"))
        .when(price.isNull() | (price <= 0), F.lit("invalid_price"))
        .when(price > 10000, F.lit("extreme_price"))
    )
    return marked.withColumn("reason", reason).drop("_order_found").withColumn(
        "is_quarantined", F.col("reason").isNotNull()
    )


def stream_quarantine_order_items(
    spark: SparkSession, location: str, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate arriving order lines; bad ones go to a quarantine table with a reason.

    The order keys are a static, deduplicated side of a stream-static join. Each
    micro-batch writes its clean and quarantined lines under its own batch id, so a
    replayed batch replaces its own output.
    """
    items = read_stream(spark, location, "shop_order_items", max_files_per_trigger)
    order_keys = read_source(spark, location, "shop_orders").select("order_id").distinct()
    checked = quarantine_reason(items, order_keys)
    clean_dir, held_dir = os.path.join(out, "clean_order_items"), os.path.join(out, "quarantined_order_items")

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.where(~F.col("is_quarantined")).write.mode("overwrite").parquet(_batch_path(clean_dir, batch_id))
        batch.where(F.col("is_quarantined")).write.mode("overwrite").parquet(_batch_path(held_dir, batch_id))

    writer = checked.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoints", "quarantine")).foreachBatch(route)
    _run(writer, trigger)
    return spark.read.parquet(clean_dir).unionByName(spark.read.parquet(held_dir)).select(
        "id", "reason", "is_quarantined"
    )


# ------------------------------------------------------------------ order fact and daily revenue


def latest_headers(arrived: DataFrame) -> DataFrame:
    """The version of each order header that reached the warehouse last."""
    columns = arrived.columns
    newest = F.max_by(F.struct(*columns), F.struct("loaded_at", "returned_at", "delivered_at", "shipped_at", "status"))
    return arrived.groupBy("order_id").agg(newest.alias("_row")).select("_row.*")


def stream_orders_to_fct(
    spark: SparkSession, location: str, out: str, cfg: RunConfig = DEFAULT_CONFIG, trigger: dict | None = None,
    max_files_per_trigger: int | None = None, maintain_daily: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Maintain the order fact (and optionally daily revenue) from arriving order headers.

    Each micro-batch is first logged under its batch id in ``out/arrived_orders`` (a
    replay overwrites its own log). The orders it brings and the later orders of their
    buyers are rebuilt from the arrived headers plus the whole line, product and user
    tables, numbered on from each buyer's stored earlier orders, and upserted by
    ``order_id``. A header that arrives again counts for the buyer and the time that it
    had before, too. With ``maintain_daily``, the days of all those orders are re-derived
    from the stored fact.
    """
    arrived_dir = os.path.join(out, "arrived_orders")
    fct_path = os.path.join(out, "fct_orders")
    daily_path = os.path.join(out, "fct_daily_revenue")
    headers = read_stream(spark, location, "shop_orders", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(arrived_dir, batch_id))
        versions = spark.read.schema(SOURCE_SCHEMAS["shop_orders"]).parquet(arrived_dir)
        days = None
        if not table_exists(spark, fct_path):
            refresh.build_fct_orders_table(spark, fct_path, ShopModels(spark, location, cfg, raw={"shop_orders": latest_headers(versions)}))
        else:
            refresh.finish_upsert(spark, fct_path, refresh.ORDER_PARTITION)
            brought = spark.read.parquet(_batch_path(arrived_dir, batch_id)).select("order_id").distinct()
            touched = versions.join(brought, "order_id", "left_semi")
            since = touched.groupBy("user_id").agg(F.min("created_at").alias("_since"))
            later = latest_headers(versions).join(since, "user_id").where(F.col("created_at") >= F.col("_since")).drop("_since")
            m = ShopModels(spark, location, cfg, raw={"shop_orders": later})
            _, rebuilt = refresh.rebuild_orders(spark, fct_path, spark.read.parquet(fct_path), m.order_rollup, f"batch-{batch_id}", cfg)
            if maintain_daily:
                dates = rebuilt.select(F.to_date("order_date").alias("d")).unionByName(touched.select(F.to_date("created_at").alias("d")))
                # bounded by the number of dates
                days = [r.d for r in dates.distinct().collect()]
        if maintain_daily:
            fct = spark.read.parquet(fct_path)
            if days is None or not table_exists(spark, daily_path):
                refresh.build_daily_table(spark, daily_path, fct)
            else:
                refresh.refresh_days(spark, daily_path, fct, days)

    writer = headers.writeStream.option("checkpointLocation", os.path.join(out, "_checkpoints", "orders")).foreachBatch(apply)
    _run(writer, trigger)
    fct = spark.read.parquet(fct_path)
    daily = spark.read.parquet(daily_path) if maintain_daily else None
    return fct, daily


# ------------------------------------------------------------------ query entry points


def stream_stage_events_query(spark: SparkSession, location: str) -> DataFrame:
    """Stage the clickstream as a stream until caught up; the staged table read back."""
    out = stream_stage_events(spark, location, run_folder(spark, "stream-stage-events"))
    return out.select(
        "event_id", "user_id", "session_id", "event_timestamp", "event_type", "event_category", "browser_family",
        "user_state", "user_city", "has_missing_user", "has_missing_session",
    )


def stream_event_category_counts_query(spark: SparkSession, location: str) -> DataFrame:
    return stream_event_category_counts(spark, location, run_folder(spark, "stream-event-counts"))


def stream_session_rollup_query(spark: SparkSession, location: str) -> DataFrame:
    return stream_session_rollup(spark, location, run_folder(spark, "stream-sessions"))


def stream_freshness_monitor_query(spark: SparkSession, location: str) -> DataFrame:
    return stream_freshness_monitor(spark, location, run_folder(spark, "stream-freshness"))


def stream_quarantine_order_items_query(spark: SparkSession, location: str) -> DataFrame:
    return stream_quarantine_order_items(spark, location, run_folder(spark, "stream-quarantine"))


def stream_orders_to_fct_query(spark: SparkSession, location: str) -> DataFrame:
    fct, _ = stream_orders_to_fct(spark, location, run_folder(spark, "stream-orders"))
    return fct.select(
        "order_id", "user_id", "order_status", "order_date", "order_total", "customer_order_number",
        "customer_running_total", "customer_segment_at_order",
    )


def stream_daily_revenue_upsert_query(spark: SparkSession, location: str) -> DataFrame:
    _, daily = stream_orders_to_fct(spark, location, run_folder(spark, "stream-daily"), maintain_daily=True)
    return daily.select(
        "revenue_date", "total_orders", "total_revenue", "unique_customers", "revenue_7day_avg", "revenue_ly",
        "daily_performance_status",
    )
