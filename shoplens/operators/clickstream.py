"""Clickstream rollups: per-session summaries and the daily browsing funnel.

Copies of an event share its ``event_id``, so both rollups first keep one row per
event (a shuffle on the evenly spread event id, not on the session) and then
aggregate with map-side partial aggregation, which keeps a very busy session or
visitor from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import safe_div


#: What a session's summary is made of.
SESSION_COLUMNS = ["event_id", "session_id", "user_id", "event_timestamp", "event_category", "sequence_number"]


def distinct_events(stage_events: DataFrame) -> DataFrame:
    return stage_events.where(F.col("session_id").isNotNull()).dropDuplicates(["event_id"])


def session_rollup_aggs():
    cat = F.col("event_category")
    # landing page: smallest sequence number (NULL last), ties by smaller event id
    landing_key = F.struct(F.col("sequence_number").isNull(), F.col("sequence_number"), F.col("event_id"))
    return [
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("events"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count_if(cat == "Product View").alias("product_views"),
        F.count_if(cat == "Add to Cart").alias("cart_adds"),
        F.count_if(cat == "Purchase").alias("purchases"),
        F.min_by(cat, landing_key).alias("landing_category"),
    ]


def finish_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "session_id",
        "user_id",
        "events",
        "first_event_at",
        "last_event_at",
        F.timestamp_diff("SECOND", F.col("first_event_at"), F.col("last_event_at")).alias("duration_seconds"),
        "product_views",
        "cart_adds",
        "purchases",
        (F.col("purchases") > 0).alias("converted"),
        "landing_category",
    )


def session_summary(stage_events: DataFrame) -> DataFrame:
    """One row per session: owner, length, duration, funnel counts, conversion and landing page."""
    sessions = distinct_events(stage_events).groupBy("session_id").agg(*session_rollup_aggs())
    return finish_sessions(sessions)


def event_funnel_daily(stage_events: DataFrame) -> DataFrame:
    """Sessions per UTC day that viewed a product, added to cart and purchased, with step rates.

    Sessions are first reduced to one row per (day, session) with three flags, so a
    session spanning midnight counts on both days and copies change nothing.
    """
    cat = F.col("event_category")
    per_session = (
        stage_events.where(F.col("session_id").isNotNull())
        .groupBy(F.to_date("event_timestamp").alias("event_date"), "session_id")
        .agg(
            F.bool_or(cat == "Product View").alias("_viewed"),
            F.bool_or(cat == "Add to Cart").alias("_carted"),
            F.bool_or(cat == "Purchase").alias("_bought"),
        )
    )
    daily = per_session.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("_viewed").alias("viewing_sessions"),
        F.count_if("_carted").alias("cart_sessions"),
        F.count_if("_bought").alias("purchase_sessions"),
    )
    return daily.withColumns(
        {
            "cart_rate": safe_div(F.col("cart_sessions"), F.col("viewing_sessions")),
            "purchase_rate": safe_div(F.col("purchase_sessions"), F.col("cart_sessions")),
        }
    )
