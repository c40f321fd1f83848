"""Streaming jobs reach the batch result over several micro-batches and survive a restart."""

import os

from pyspark.sql import functions as F

from shoplens.operators import clickstream
from shoplens.plans.models import ShopModels
from shoplens.sources import read_source
from shoplens.streaming import jobs as streams
from tests.compare import rows_of
from tests.rows import table, ts


def _split_events(spark, sf001, folder, parts=3):
    """Copy the clickstream into ``parts`` files, in arrival order, as a folder table."""
    events = read_source(spark, sf001, "web_events").withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("loaded_at", "id")))
    target = os.path.join(folder, "web_events.parquet")
    for p in range(1, parts + 1):
        events.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "_parts", str(p)))
    return target


def _publish_part(spark, folder, target, p):
    spark.read.parquet(os.path.join(folder, "_parts", str(p))).coalesce(1).write.mode("append").parquet(target)


def test_session_rollup_over_micro_batches_equals_batch(spark, sf001, scratch):
    target = _split_events(spark, sf001, scratch)
    for p in (1, 2, 3):
        _publish_part(spark, scratch, target, p)
    out = streams.stream_session_rollup(spark, scratch, os.path.join(scratch, "out"), max_files_per_trigger=1)
    batch = clickstream.session_summary(ShopModels(spark, scratch).stage_events)
    cols = batch.columns
    assert sorted(rows_of([r.asDict() for r in out.collect()], cols), key=repr) == \
        sorted(rows_of([r.asDict() for r in batch.collect()], cols), key=repr)


def test_stage_events_stream_restarts_without_loss_or_duplicates(spark, sf001, scratch):
    target = _split_events(spark, sf001, scratch)
    out = os.path.join(scratch, "out")
    _publish_part(spark, scratch, target, 1)
    first = streams.stream_stage_events(spark, scratch, out).count()
    for p in (2, 3):
        _publish_part(spark, scratch, target, p)
    total = streams.stream_stage_events(spark, scratch, out).count()
    expected = ShopModels(spark, scratch).stage_events.count()
    assert 0 < first < total == expected


def test_quarantine_reasons_first_match(spark, sf001, scratch):
    out = streams.stream_quarantine_order_items(spark, sf001, os.path.join(scratch, "q"))
    items = read_source(spark, sf001, "shop_order_items")
    assert out.count() == items.count()
    reasons = {r.reason for r in out.select("reason").distinct().collect()}
    assert reasons <= {None, "missing_order", "missing_product", "invalid_price", "extreme_price"}
    assert out.where(F.col("is_quarantined") != F.col("reason").isNotNull()).count() == 0


def _clicks(spark, folder, part, rows):
    """One file of made-up events: (id, session, user, type, arrival hour)."""
    full = [dict(id=i, session_id=s, user_id=u, event_type=e, sequence_number=i, created_at=ts(2022, 1, 1, 0, i), loaded_at=ts(2022, 1, day))
            for i, s, u, e, day in rows]
    table(spark, "web_events", full).coalesce(1).write.mode("append").parquet(os.path.join(folder, "web_events.parquet"))


def test_late_and_repeated_events_count_in_sessions_and_hours(spark, scratch):
    rows = [[(1, "a", 7, "product", 1)], [(2, "a", 7, "cart", 20), (9, "b", 8, "home", 20)], [(3, "a", 7, "home", 2), (1, "a", 7, "product", 1)]]
    for part, events in enumerate(rows):
        _clicks(spark, scratch, part, events)
    location = f"file:{scratch}"
    sessions = streams.stream_session_rollup(spark, location, os.path.join(scratch, "s"), max_files_per_trigger=1)
    assert {r.session_id: r.events for r in sessions.collect()} == {"a": 3, "b": 1}
    stored = spark.read.parquet(os.path.join(scratch, "s", "session_events")).drop("batch_id")
    assert sorted(stored.columns) == sorted(clickstream.SESSION_COLUMNS)
    hours = streams.stream_event_category_counts(spark, location, os.path.join(scratch, "h"), max_files_per_trigger=1)
    assert sum(r.events for r in hours.collect()) == 5
    assert {r.event_category: r.users for r in hours.collect()}["Add to Cart"] == 1
    assert max(r.users for r in hours.collect()) == 2
