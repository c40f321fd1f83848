"""Order fact: one row per valid order with line rollups and the buyer's order sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.functions import elapsed_days, ladder, mean_money, money_sum, safe_div
from shoplens.functions.expressions import MONEY

ORDER_HEADER_COLUMNS = [
    "order_id", "user_id", "order_status", "order_date", "item_count", "customer_gender",
    "shipped_at", "delivered_at", "returned_at", "is_complete", "is_cancelled", "is_shipped",
    "is_delivered", "order_hour", "order_day_of_week", "order_month", "order_quarter", "order_year",
    "order_day_name", "order_time_of_day", "is_weekend", "delivery_days",
]


def valid_orders(orders: DataFrame) -> DataFrame:
    """Staged headers with a buyer, a positive stated line count and no future date."""
    return orders.where(
        ~F.col("has_missing_user") & ~F.col("has_invalid_item_count") & ~F.col("is_future_order")
    )


def distinct_in_order(column: str) -> Column:
    """``count_distinct`` for the few lines of an order.

    Several ``count_distinct`` make Spark shuffle every line once for each of them. A set per order needs no such
    copies, and it never holds more values than the catalogue has products.
    """
    return F.size(F.collect_set(column)).cast("long")


def order_rollup(orders: DataFrame, enriched: DataFrame) -> DataFrame:
    """Line rollups per order joined to the valid header, one row per order with lines.

    Lines are aggregated by ``order_id`` before the join (partial aggregation runs
    map-side), so only one row per order meets the header.
    """
    price = F.col("unit_price")
    returned = F.col("is_returned")
    group = F.col("category_group")
    pc = F.col("price_category")
    lines = enriched.groupBy("order_id").agg(
        money_sum(price).alias("order_total"),
        money_sum(F.col("item_gross_profit")).alias("total_gross_profit"),
        money_sum(F.col("returned_value")).alias("returned_amount"),
        money_sum(F.when(~returned, price).otherwise(F.lit(0.0))).alias("net_order_total"),
        F.avg("item_gross_margin_pct").alias("avg_gross_margin_pct"),
        distinct_in_order("product_id").alias("unique_products"),
        distinct_in_order("category").alias("unique_categories"),
        distinct_in_order("brand").alias("unique_brands"),
        F.count(F.lit(1)).alias("total_line_items"),
        mean_money(price).alias("avg_item_price"),
        F.max(price).alias("max_item_price"),
        F.min(price).alias("min_item_price"),
        F.stddev_samp(price).alias("price_stddev"),
        F.count_if(group == "Apparel").alias("apparel_items"),
        F.count_if(group == "Footwear").alias("footwear_items"),
        F.count_if(group == "Accessories").alias("accessories_items"),
        F.count_if(pc == "Luxury").alias("luxury_items"),
        F.count_if(pc == "Premium").alias("premium_items"),
        F.count_if(pc == "Budget").alias("budget_items"),
        F.max("user_age").alias("customer_age"),
        F.max("user_age_group").alias("customer_age_group"),
        F.max("user_generation").alias("customer_generation"),
        F.max("user_state").alias("customer_state"),
        F.max("user_country").alias("customer_country"),
        F.max("user_region").alias("customer_region"),
        F.bool_or("is_domestic").alias("is_domestic_customer"),
        F.max("user_acquisition_channel").alias("customer_acquisition_channel"),
    )
    header = valid_orders(orders).select(
        *[c for c in ORDER_HEADER_COLUMNS], F.col("is_returned").alias("order_has_returns")
    )
    return header.join(lines, "order_id")


def running_total(before: Column, within: Column) -> Column:
    """Spend so far from a total before a part of the history and one inside it; NULL until an order has a price."""
    return F.coalesce(before + within, before, within)


def order_sequence(rollup: DataFrame) -> DataFrame:
    """Per buyer, ordered by order date then order id, over all statuses.

    A buyer may hold a large share of all orders, so the buyer is not a window
    partition. Orders are numbered and summed inside each (buyer, day); a small table
    with one row per buyer and day then supplies what came before that day: orders,
    spend and the last order. Everything stays lazy, and the day table reads only the
    columns that it needs. Running totals are decimal, so thresholds on them are exact.
    """
    total = F.col("order_total").cast(MONEY)
    dated = rollup.withColumn("_day", F.to_date("order_date"))
    in_day = Window.partitionBy("user_id", "_day").orderBy("order_date", "order_id")
    local = dated.withColumns(
        {
            "_rn": F.row_number().over(in_day),
            "_run": F.sum(total).over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_prev_date": F.lag("order_date").over(in_day),
            "_prev_value": F.lag("order_total").over(in_day),
        }
    )
    last = F.struct(F.col("order_date").alias("d"), F.col("order_total").alias("v"))
    days = dated.groupBy("user_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(total).alias("_s"), F.max_by(last, F.struct("order_date", "order_id")).alias("_last")
    )
    before = Window.partitionBy("user_id").orderBy("_day")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "user_id",
        "_day",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.sum("_s").over(earlier).cast(MONEY).alias("_s_before"),
        F.lag("_last").over(before).alias("_day_before"),
    )
    first = F.col("_rn") == 1
    number = F.col("_n_before") + F.col("_rn")
    seq = local.join(offsets, ["user_id", "_day"]).withColumns(
        {
            "customer_order_number": number.cast("long"),
            "customer_running_total": running_total(F.col("_s_before"), F.col("_run")).cast("double"),
            "customer_running_orders": number.cast("long"),
            "previous_order_date": F.when(first, F.col("_day_before.d")).otherwise(F.col("_prev_date")),
            "previous_order_value": F.when(first, F.col("_day_before.v")).otherwise(F.col("_prev_value")),
        }
    )
    seq = seq.drop("_day", "_rn", "_run", "_prev_date", "_prev_value", "_n_before", "_s_before", "_day_before")
    return seq.withColumn("days_since_previous_order", elapsed_days(F.col("previous_order_date"), F.col("order_date")))


def segment_at_order(df: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The buyer's segment as it stood when the order was placed."""
    return df.withColumn(
        "customer_segment_at_order",
        ladder(
            [
                (F.col("customer_running_total") >= F.lit(cfg.vip_threshold), "VIP"),
                (F.col("customer_running_orders") >= 5, "Loyal"),
                (F.col("customer_running_orders") >= 2, "Regular"),
            ],
            "New",
        ),
    )


def order_labels(df: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    total, prev = F.col("order_total"), F.col("previous_order_value")
    gap = F.col("days_since_previous_order")
    month = F.col("order_month")
    return df.withColumns(
        {
            "is_first_order": F.col("customer_order_number") == 1,
            "is_early_order": F.col("customer_order_number") <= 3,
            "order_size_category": ladder(
                [(total >= F.lit(cfg.high_value_order), "Large"), (total >= 100, "Medium"), (total >= 50, "Small")],
                "Micro",
            ),
            "product_diversity_ratio": safe_div(F.col("unique_products"), F.col("total_line_items")),
            "category_diversity_ratio": safe_div(F.col("unique_categories"), F.col("total_line_items")),
            "return_rate_by_value": safe_div(F.col("returned_amount"), total),
            "has_returns": F.coalesce(F.col("returned_amount") > 0, F.lit(False)),
            "value_trend": ladder(
                [
                    (F.col("customer_order_number") == 1, "First Order"),
                    (total > prev * F.lit(1.2), "Increasing Value"),
                    (total < prev * F.lit(0.8), "Decreasing Value"),
                ],
                "Stable Value",
            ),
            "repurchase_timing": ladder(
                [(gap.isNull(), "First Order"), (gap <= 30, "Quick Repeat"), (gap <= 90, "Regular Repeat"), (gap <= 180, "Slow Repeat")],
                "Long Gap",
            ),
            "seasonal_period": ladder(
                [(month.isin(11, 12), "Holiday Season"), (month.between(6, 8), "Summer"), (month.between(3, 5), "Spring")],
                "Regular Season",
            ),
        }
    )


def numbered_orders(rollup: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The order fact: sequence, segment at order time and labels added to the rollup of each order.

    The sequence reads the rollup twice, so it pays to store it first.
    """
    return (
        rollup.transform(order_sequence)
        .transform(lambda d: segment_at_order(d, cfg))
        .transform(lambda d: order_labels(d, cfg))
    )


def fct_orders(orders: DataFrame, enriched: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """The order fact straight from staged headers and enriched lines, one row per order."""
    return numbered_orders(order_rollup(orders, enriched), cfg)


FCT_ORDERS_COLUMNS = [
    "order_id", "user_id", "order_status", "order_date", "order_total", "total_line_items",
    "returned_amount", "net_order_total", "price_stddev", "customer_order_number",
    "customer_running_total", "previous_order_date", "days_since_previous_order",
    "customer_segment_at_order", "order_size_category", "value_trend",
]
