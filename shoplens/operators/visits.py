"""What visitors did before they bought: sessions derived from pauses, and revenue credited to traffic sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money_sum
from shoplens.operators.clickstream import distinct_events

PAUSE_MINUTES = 30
#: How long before an order a session still counts as a touch.
TOUCH_HOURS = 720
REVENUE_STATUSES = ("Complete", "Shipped", "Processing")


def _longer_pause(before: F.Column, after: F.Column, minutes: int) -> F.Column:
    return after > before + F.make_dt_interval(mins=F.lit(minutes))


def derived_sessions(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Sessions of raw clickstream events: a visitor's next event after a longer pause starts a new one.

    A visitor may hold a large share of all events, so pauses are found inside each (visitor, hour), and a table
    with one row per visitor and hour supplies how many sessions began before that hour. The events are read for
    both, with the same columns, so that Spark shuffles them only once.
    """
    visitor = F.coalesce(F.col("user_id").cast("string"), F.col("ip_address"))
    # dropDuplicates gives the same rows, but Spark doesn't reuse a shuffle that stands above it
    once = events.select("id", visitor.alias("visitor"), "session_id", "created_at").groupBy("id").agg(
        *[F.first(c).alias(c) for c in ("visitor", "session_id", "created_at")])
    rows = once.select("visitor", "session_id", "created_at", F.date_trunc("hour", "created_at").alias("_hour")).where(
        F.col("visitor").isNotNull() & F.col("_hour").isNotNull())
    in_hour = Window.partitionBy("visitor", "_hour").orderBy("created_at", "session_id")
    starts = F.coalesce(_longer_pause(F.lag("created_at").over(in_hour), F.col("created_at"), pause_minutes), F.lit(False))
    # of events at the same time only the first can follow a pause, so they share a session
    local = rows.withColumn("_starts", starts.cast("long")).withColumn("_local", F.sum("_starts").over(in_hour))

    hours = local.groupBy("visitor", "_hour").agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"), F.sum("_starts").alias("_inside"))
    by_visitor = Window.partitionBy("visitor").orderBy("_hour")
    opens = F.coalesce(_longer_pause(F.lag("_last").over(by_visitor), F.col("_first"), pause_minutes), F.lit(True))
    offsets = hours.withColumn("_opens", opens.cast("long")).select(
        "visitor", "_hour", (F.sum(F.col("_opens") + F.col("_inside")).over(by_visitor) - F.col("_inside")).alias("_before"))

    parts = local.join(offsets, ["visitor", "_hour"]).groupBy(
        "visitor", (F.col("_before") + F.col("_local")).alias("_number"), "session_id"
    ).agg(F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("events"))
    sessions = parts.groupBy("visitor", "_number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
        F.count("session_id").alias("given_sessions"), F.max("session_id").alias("session_id"))
    spread = parts.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(F.count(F.lit(1)).alias("_in")).where("_in > 1")
    # sessions without an id match nothing; the second key keeps them from meeting in one task
    salt = F.when(F.col("session_id").isNull(), F.xxhash64("visitor", "_number")).otherwise(F.lit(0))
    marked = sessions.withColumn("_salt", salt).join(spread.withColumn("_salt", F.lit(0).cast("long")), ["session_id", "_salt"], "left")
    return marked.select(
        "visitor", "started_at", "ended_at", "events", "given_sessions",
        ((F.col("given_sessions") == 1) & F.col("_in").isNull()).alias("ids_agree"))


def session_sources(stage_events: DataFrame) -> DataFrame:
    """(session_id, user_id, first_event_at, source): the source is that of the session's earliest event."""
    first = F.struct("event_timestamp", "event_id")
    return distinct_events(stage_events).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("event_timestamp").alias("first_event_at"),
        F.min_by(F.coalesce("traffic_source", F.lit("Unknown")), first).alias("source"))


def channel_attribution(orders: DataFrame, stage_events: DataFrame, touch_hours: int = TOUCH_HOURS) -> DataFrame:
    """Monthly order revenue by the traffic sources of the buyer's sessions in the ``touch_hours`` before.

    Sessions are dealt to two neighbouring periods of that length, so each order meets only the sessions of its
    own period instead of its buyer's whole history.
    """
    period = lambda at: F.floor(F.unix_timestamp(at) / F.lit(touch_hours * 3600))
    touches = session_sources(stage_events).where(F.col("user_id").isNotNull()).withColumn(
        "_period", F.explode(F.array(period("first_event_at"), period("first_event_at") + 1)))
    sold = orders.where(F.col("order_status").isin(*REVENUE_STATUSES)).select(
        "order_id", "user_id", "order_date", F.coalesce("order_total", F.lit(0.0)).alias("order_total"), period("order_date").alias("_period"))
    o, t = sold.alias("o"), touches.alias("t")
    near = (F.col("t.first_event_at") <= F.col("o.order_date")) & (
        F.col("t.first_event_at") >= F.col("o.order_date") - F.make_dt_interval(hours=F.lit(touch_hours)))
    met = o.join(t, (F.col("o.user_id") == F.col("t.user_id")) & (F.col("o._period") == F.col("t._period")) & near, "left")
    per_source = met.groupBy("o.order_id", F.coalesce("t.source", F.lit("No session")).alias("source")).agg(
        F.first("o.order_date").alias("order_date"), F.first("o.order_total").alias("order_total"),
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("t.first_event_at", "t.session_id")).alias("_latest"))
    of_order = Window.partitionBy("order_id")
    shares = per_source.withColumns({
        "_share": F.col("order_total") * F.col("_n") / F.sum("_n").over(of_order),
        "_is_last": F.col("_latest") == F.max("_latest").over(of_order),
    })
    return shares.groupBy(F.to_date(F.date_trunc("month", "order_date")).alias("order_month"), "source").agg(
        F.count(F.lit(1)).alias("touched_orders"),
        F.count_if("_is_last").alias("last_touch_orders"),
        money_sum(F.when(F.col("_is_last"), F.col("order_total")).otherwise(F.lit(0.0))).alias("last_touch_revenue"),
        F.sum("_share").alias("shared_revenue"))
