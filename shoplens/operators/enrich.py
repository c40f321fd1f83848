"""Line-item enrichment: valid order lines joined to product, order and buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import flag, ladder, r2


def item_profitability(df: DataFrame) -> DataFrame:
    """Profit, margin, price variance against list price and the pricing strategy of each line."""
    sale, cost, retail = F.col("unit_price"), F.col("product_cost"), F.col("retail_price")
    profit = sale - cost
    variance = sale - retail
    return df.withColumns(
        {
            "item_gross_profit": profit,
            "item_gross_margin_pct": F.when(sale > 0, r2(profit / sale * F.lit(100.0))).otherwise(F.lit(0.0)),
            "price_variance": variance,
            "price_variance_pct": F.when(retail > 0, r2(variance / retail * F.lit(100.0))).otherwise(F.lit(0.0)),
            "pricing_strategy": ladder(
                [
                    (sale > retail * F.lit(1.05), "Premium Pricing"),
                    (sale < retail * F.lit(0.95), "Discount Pricing"),
                ],
                "Standard Pricing",
            ),
            "returned_value": F.when(F.col("is_returned"), sale).otherwise(F.lit(0.0)),
            "returned_profit_impact": F.when(F.col("is_returned"), profit).otherwise(F.lit(0.0)),
        }
    )


def order_items_enriched(
    items: DataFrame, products: DataFrame, orders: DataFrame, users: DataFrame
) -> DataFrame:
    """One row per valid staged line (repeats stay), with product, order and buyer columns.

    Inputs are the staged tables. A line is kept when its price is valid and its
    product is set, its product has a valid cost and no negative margin, its order
    has a buyer, and its **own** ``user_id`` matches a staged user. Each side is
    filtered and pruned before the joins; the joins are plain equi-joins, so Spark
    chooses broadcast or shuffle by measured size (AQE) rather than by a hint.
    """
    lines = items.where(~F.col("has_invalid_price") & ~F.col("has_missing_product")).select(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "inventory_item_id",
        F.col("sale_price").alias("unit_price"),
        "quantity",
        "line_total",
        "discount_amount",
        "is_returned",
        "is_shipped",
        "is_delivered",
        "item_status",
        "order_item_date",
    )
    prods = products.where(~F.col("has_invalid_cost") & ~F.col("has_negative_margin")).select(
        "product_id",
        "product_name",
        "category",
        "brand",
        "department",
        "retail_price",
        F.col("cost").alias("product_cost"),
        F.col("margin_amount").alias("product_margin"),
        F.col("margin_percentage").alias("product_margin_pct"),
        "price_category",
        "category_group",
        "brand_tier",
    )
    hdr = orders.where(~F.col("has_missing_user")).select(
        "order_id",
        "order_status",
        "order_date",
        "order_hour",
        "order_day_of_week",
        "order_month",
        "order_quarter",
        "order_year",
        "order_day_name",
        "order_time_of_day",
        "is_weekend",
        "delivery_days",
        F.col("is_complete").alias("order_complete"),
    )
    buyers = users.select(
        "user_id",
        F.col("age").alias("user_age"),
        F.col("age_group").alias("user_age_group"),
        F.col("generation").alias("user_generation"),
        F.col("state").alias("user_state"),
        F.col("country").alias("user_country"),
        F.col("region").alias("user_region"),
        "is_domestic",
        F.col("acquisition_channel").alias("user_acquisition_channel"),
    )
    joined = lines.join(prods, "product_id").join(hdr, "order_id").join(buyers, "user_id")
    return joined.transform(item_profitability).withColumn("order_complete", flag(F.col("order_complete")))


ORDER_ITEMS_ENRICHED_COLUMNS = [
    "order_item_id", "order_id", "user_id", "product_id", "unit_price", "product_cost", "order_status",
    "order_date", "is_returned", "order_complete", "category_group", "brand_tier", "price_category",
    "department", "user_region", "is_domestic", "item_gross_profit", "item_gross_margin_pct",
    "pricing_strategy", "returned_value",
]


def order_item_bridge(enriched: DataFrame) -> DataFrame:
    """Order-to-product bridge: every valid line with quantity, price, return flag and buyer."""
    return enriched.select(
        "order_item_id", "order_id", "product_id", "user_id", "quantity", "unit_price", "is_returned"
    )
