"""Daily revenue fact: one row per day with orders that are fulfilled or still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import ladder, mean_money, money_sum, safe_div

REVENUE_STATUSES = ("Complete", "Shipped", "Processing")


def daily_rollup(fct_orders: DataFrame) -> DataFrame:
    """Per ``revenue_date`` (UTC date of the order) over Complete, Shipped and Processing orders.

    ``returning_customers`` counts orders, not people, so its rate can pass 1.
    """
    seg = F.col("customer_segment_at_order")
    size = F.col("order_size_category")
    tod = F.col("order_time_of_day")
    num = F.col("customer_order_number")
    dd = F.col("delivery_days")
    return (
        fct_orders.where(F.col("order_status").isin(*REVENUE_STATUSES))
        .groupBy(F.to_date("order_date").alias("revenue_date"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money_sum(F.col("order_total")).alias("total_revenue"),
            money_sum(F.col("net_order_total")).alias("net_revenue"),
            money_sum(F.col("returned_amount")).alias("total_returns"),
            money_sum(F.col("total_gross_profit")).alias("total_gross_profit"),
            F.sum("total_line_items").alias("total_items_sold"),
            F.sum("unique_products").alias("total_unique_products_sold"),
            F.sum("apparel_items").alias("apparel_items_sold"),
            F.sum("footwear_items").alias("footwear_items_sold"),
            F.sum("accessories_items").alias("accessories_items_sold"),
            F.sum("luxury_items").alias("luxury_items_sold"),
            F.sum("premium_items").alias("premium_items_sold"),
            F.sum("budget_items").alias("budget_items_sold"),
            mean_money(F.col("order_total")).alias("avg_order_value"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.count_distinct("user_id").alias("unique_customers"),
            F.count_if(num == 1).alias("new_customers"),
            F.count_if(num != 1).alias("returning_customers"),
            F.count_if(num <= 3).alias("early_orders"),
            F.count_if(size == "Large").alias("large_orders"),
            F.count_if(size == "Medium").alias("medium_orders"),
            F.count_if(size == "Small").alias("small_orders"),
            F.count_if(F.col("is_domestic_customer")).alias("domestic_orders"),
            F.count_if(~F.col("is_domestic_customer")).alias("international_orders"),
            F.count_if(seg == "VIP").alias("vip_orders"),
            F.count_if(seg == "Loyal").alias("loyal_orders"),
            F.count_if(seg == "Regular").alias("regular_orders"),
            F.count_if(seg == "New").alias("new_customer_orders"),
            F.count_if(F.col("is_weekend")).alias("weekend_orders"),
            F.count_if(tod == "Evening").alias("evening_orders"),
            F.count_if(tod == "Morning").alias("morning_orders"),
            F.count_if(F.col("is_complete")).alias("completed_orders"),
            F.count_if(F.col("is_cancelled")).alias("cancelled_orders"),
            F.count_if(F.col("order_has_returns")).alias("orders_with_returns"),
            F.count_if(dd <= 3).alias("fast_deliveries"),
            F.count_if(dd > 7).alias("slow_deliveries"),
            F.count_distinct("customer_state").alias("states_with_orders"),
            F.count_distinct("customer_country").alias("countries_with_orders"),
        )
    )


def daily_ratios(daily: DataFrame) -> DataFrame:
    """Unrounded fractions; NULL when the divisor is 0."""
    c = F.col
    return daily.withColumns(
        {
            "gross_margin_rate": safe_div(c("total_gross_profit"), c("total_revenue")),
            "return_rate": safe_div(c("total_returns"), c("total_revenue")),
            "returning_customer_rate": safe_div(c("returning_customers"), c("unique_customers")),
            "new_customer_rate": safe_div(c("new_customers"), c("unique_customers")),
            "cancellation_rate": safe_div(c("cancelled_orders"), c("total_orders")),
            "international_order_rate": safe_div(c("international_orders"), c("total_orders")),
            "weekend_order_rate": safe_div(c("weekend_orders"), c("total_orders")),
            "fast_delivery_rate": safe_div(c("fast_deliveries"), c("completed_orders")),
            "revenue_per_new_customer": safe_div(c("total_revenue"), c("new_customers")),
            "orders_per_new_customer": safe_div(c("new_customer_orders"), c("new_customers")),
            "luxury_item_mix": safe_div(c("luxury_items_sold"), c("total_items_sold")),
            "apparel_item_mix": safe_div(c("apparel_items_sold"), c("total_items_sold")),
        }
    )


def _by_day() -> Window:
    # One row per calendar day with sales: this global window is bounded by the
    # number of days, not by the order volume.
    return Window.orderBy("revenue_date")


def daily_year_over_year(daily: DataFrame) -> DataFrame:
    """Values 365 **rows** earlier: days without sales shift the comparison."""
    w = _by_day()
    ly = F.lag("total_revenue", 365).over(w)
    cly = F.lag("unique_customers", 365).over(w)
    return daily.withColumns({"revenue_ly": ly, "customers_ly": cly}).withColumns(
        {
            "revenue_yoy_growth": safe_div(F.col("total_revenue") - F.col("revenue_ly"), F.col("revenue_ly")),
            "customer_growth_yoy": safe_div(F.col("unique_customers") - F.col("customers_ly"), F.col("customers_ly")),
        }
    )


def daily_moving_averages(daily: DataFrame) -> DataFrame:
    """Trailing 7- and 30-row means including the current row; shorter at the start."""
    w = _by_day()
    return daily.withColumns(
        {
            "revenue_7day_avg": F.avg("total_revenue").over(w.rowsBetween(-6, 0)),
            "revenue_30day_avg": F.avg("total_revenue").over(w.rowsBetween(-29, 0)),
            "customers_7day_avg": F.avg("unique_customers").over(w.rowsBetween(-6, 0)),
        }
    )


def daily_performance(daily: DataFrame) -> DataFrame:
    rev, avg30 = F.col("total_revenue"), F.col("revenue_30day_avg")
    return daily.withColumn(
        "daily_performance_status",
        ladder(
            [(rev > avg30 * F.lit(1.2), "High Performance"), (rev < avg30 * F.lit(0.8), "Low Performance")],
            "Normal Performance",
        ),
    )


def daily_windows(daily: DataFrame) -> DataFrame:
    """Apply the row-ordered windows (lags and moving means) and the status to daily rows."""
    return daily.transform(daily_year_over_year).transform(daily_moving_averages).transform(daily_performance)


def fct_daily_revenue(fct_orders: DataFrame) -> DataFrame:
    return daily_rollup(fct_orders).transform(daily_ratios).transform(daily_windows)


FCT_DAILY_REVENUE_COLUMNS = [
    "revenue_date", "total_orders", "total_revenue", "net_revenue", "total_returns", "unique_customers",
    "new_customers", "returning_customers", "avg_order_value", "return_rate", "revenue_7day_avg",
    "revenue_30day_avg", "revenue_ly", "revenue_yoy_growth", "daily_performance_status",
]
