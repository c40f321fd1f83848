"""Product analytics: sales metrics per product and the product dimension."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig, utc
from shoplens.functions import ladder, mean_money, money_sum, r2

RECENT_DAYS = 90


def _g(num, den):
    return F.when(den > 0, r2(num / den)).otherwise(F.lit(0.0))


def recent_cutoff(cfg: RunConfig):
    d = cfg.today - timedelta(days=RECENT_DAYS)
    return utc(d.year, d.month, d.day)


def product_sales(completed: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product over completed-order lines: volume, revenue, seasonality and recent sales.

    Quarter counts pool all years. Recent sales are lines on or after today minus 90
    days, with no upper bound.
    """
    price = F.col("unit_price")
    quarter = F.quarter("order_date")
    recent = F.col("order_date") >= F.lit(recent_cutoff(cfg))
    return completed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_units_sold"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.count_distinct(F.to_date("order_date")).alias("active_sales_days"),
        F.count_distinct("user_state").alias("states_sold_in"),
        F.count_distinct("user_region").alias("regions_sold_in"),
        money_sum(price).alias("total_revenue"),
        money_sum(F.col("item_gross_profit")).alias("total_gross_profit"),
        money_sum(F.col("returned_value")).alias("total_returned_revenue"),
        mean_money(price).alias("avg_selling_price"),
        F.avg("item_gross_margin_pct").alias("avg_gross_margin_pct"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.count_if(F.col("is_returned")).alias("units_returned"),
        F.count_if(F.col("is_domestic")).alias("domestic_sales"),
        F.count_if(F.col("user_age_group") == "25-34").alias("sales_to_millennials"),
        F.count_if(F.col("user_age_group") == "35-44").alias("sales_to_gen_x"),
        F.count_if(quarter == 1).alias("q1_sales"),
        F.count_if(quarter == 2).alias("q2_sales"),
        F.count_if(quarter == 3).alias("q3_sales"),
        F.count_if(quarter == 4).alias("q4_sales"),
        F.coalesce(money_sum(F.when(recent, price)), F.lit(0.0)).alias("revenue_90d"),
        F.count_if(recent).alias("units_sold_90d"),
    )


def product_metrics(enriched: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    sales = product_sales(enriched.where(F.col("order_complete")), cfg)
    units = F.col("total_units_sold")
    quarters = F.col("q1_sales") + F.col("q2_sales") + F.col("q3_sales") + F.col("q4_sales")
    rev90 = F.col("revenue_90d")
    return sales.withColumns(
        {
            "q4_seasonality_index": _g(F.col("q4_sales") * 4, quarters),
            "recent_performance_status": ladder(
                [(rev90 > 5000, "Hot"), (rev90 > 1000, "Warm"), (rev90 > 100, "Cool"), (rev90 > 0, "Cold")],
                "No Recent Sales",
            ),
            "return_rate": _g(F.col("units_returned") * 100, units),
            "avg_units_per_order": _g(units, F.col("total_orders")),
            "revenue_per_customer": _g(F.col("total_revenue"), F.col("unique_customers")),
            "geographic_reach_score": F.col("states_sold_in") + F.col("regions_sold_in"),
            "customer_diversity_pct": _g(F.col("unique_customers") * 100, F.col("total_orders")),
        }
    )


PRODUCT_METRICS_COLUMNS = [
    "product_id", "total_units_sold", "total_orders", "unique_customers", "total_revenue",
    "total_gross_profit", "units_returned", "first_sale_date", "last_sale_date", "q1_sales", "q2_sales",
    "q3_sales", "q4_sales", "q4_seasonality_index", "revenue_90d", "recent_performance_status",
    "return_rate", "revenue_per_customer",
]


def product_tiers(df: DataFrame) -> DataFrame:
    """Performance tier on revenue, inventory status on 90-day revenue (not stock), pricing position."""
    rev, rev90 = F.col("total_revenue"), F.col("revenue_90d")
    asp, retail = F.col("avg_selling_price"), F.col("retail_price")
    return df.withColumns(
        {
            "performance_tier": ladder(
                [
                    (rev >= 50000, "Star"),
                    (rev >= 20000, "High Performer"),
                    (rev >= 5000, "Good Performer"),
                    (rev >= 1000, "Average Performer"),
                    (rev > 0, "Slow Mover"),
                ],
                "No Sales",
            ),
            "inventory_status": ladder(
                [(rev90 > 1000, "Hot"), (rev90 > 100, "Moving"), (rev90 > 0, "Slow")], "Dead Stock"
            ),
            "pricing_position": ladder(
                [(asp > retail * F.lit(1.1), "Premium Priced"), (asp < retail * F.lit(0.9), "Discounted")],
                "Standard Priced",
            ),
        }
    )


def dim_products(products: DataFrame, metrics: DataFrame) -> DataFrame:
    """Valid staged products with their metrics and tiers; tiers read values before defaults."""
    valid = products.where(
        ~F.col("has_invalid_cost") & ~F.col("has_negative_margin") & ~F.col("has_missing_name")
    )
    joined = valid.join(metrics, "product_id", "left").transform(product_tiers)
    zero_double = ["total_revenue", "total_gross_profit", "revenue_90d", "return_rate", "total_returned_revenue",
                   "revenue_per_customer", "q4_seasonality_index", "avg_units_per_order", "customer_diversity_pct"]
    zero_long = ["total_units_sold", "total_orders", "unique_customers", "units_returned", "units_sold_90d",
                 "q1_sales", "q2_sales", "q3_sales", "q4_sales", "domestic_sales", "active_sales_days"]
    defaults = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero_double}
    defaults.update({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in zero_long})
    defaults["avg_selling_price"] = F.coalesce(F.col("avg_selling_price"), F.col("retail_price"))
    defaults["avg_gross_margin_pct"] = F.coalesce(F.col("avg_gross_margin_pct"), F.col("margin_percentage"))
    defaults["recent_performance_status"] = F.coalesce(F.col("recent_performance_status"), F.lit("No Sales"))
    return joined.withColumns(defaults)


DIM_PRODUCTS_COLUMNS = [
    "product_id", "product_name", "category_group", "retail_price", "margin_percentage", "total_revenue",
    "total_units_sold", "revenue_90d", "return_rate", "avg_selling_price", "recent_performance_status",
    "performance_tier", "inventory_status", "pricing_position",
]
