"""Exact numbers of different buyers for any period, from one stored bitmap of buyers per day.

Daily counts can't be added up, since a buyer may return. Bitmaps can: those of a period's days are merged, and the
orders aren't read again. A bitmap holds the buyers of 32,768 neighbouring ids, so days split into even parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.revenue import REVENUE_STATUSES

PERIODS = {"buyers_1_day": 1, "buyers_7_days": 7, "buyers_30_days": 30, "buyers_90_days": 90}


def buyers_by_day(fct_orders: DataFrame) -> DataFrame:
    """(day, id_range, buyers): the buyers with an order that is fulfilled or open, as a bitmap per day and id range."""
    user = F.col("user_id")
    return (
        fct_orders.where(F.col("order_status").isin(*REVENUE_STATUSES))
        .groupBy(F.to_date("order_date").alias("day"), F.bitmap_bucket_number(user).alias("id_range"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(user)).alias("buyers"))
    )


def distinct_buyers(by_day: DataFrame, period: Column) -> DataFrame:
    """(period, buyers): different buyers of each period, an expression of ``day`` such as its month."""
    merged = by_day.groupBy(period.alias("period"), "id_range").agg(F.bitmap_or_agg("buyers").alias("buyers"))
    return merged.groupBy("period").agg(F.sum(F.bitmap_count("buyers")).cast("long").alias("buyers"))


def rolling_buyers(by_day: DataFrame, periods: dict[str, int] = PERIODS) -> DataFrame:
    """Different buyers of the last days up to each day, from the first day to the last one, days without orders too.

    Every id range has one row per day, so a window over it is bounded by the number of days.
    """
    first, last = by_day.agg(F.min("day")).scalar(), by_day.agg(F.max("day")).scalar()
    days = by_day.select("id_range").distinct().select("id_range", F.explode(F.sequence(first, last)).alias("day"))
    by_range = Window.partitionBy("id_range").orderBy("day")
    merged = days.join(by_day, ["id_range", "day"], "left").select(
        "day", *[F.bitmap_or_agg("buyers").over(by_range.rowsBetween(1 - n, 0)).alias(name) for name, n in periods.items()])
    return merged.groupBy("day").agg(*[F.sum(F.bitmap_count(name)).cast("long").alias(name) for name in periods])
