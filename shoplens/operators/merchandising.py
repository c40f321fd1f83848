"""Questions of the people who plan the range: what sells together, and what was really earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import money_sum, safe_div
from shoplens.operators.visits import REVENUE_STATUSES


def products_bought_together(enriched: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how often and how much more often than chance.

    Lines are reduced to distinct (order, product) first, so repeats and several lines of one product change
    nothing, and an order pairs only its own products.
    """
    baskets = enriched.where(F.col("order_status").isin(*REVENUE_STATUSES)).select("order_id", "product_id").distinct()
    left = baskets.withColumnRenamed("product_id", "product_a")
    right = baskets.withColumnRenamed("product_id", "product_b")
    pairs = left.join(right, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    with_product = lambda side: baskets.groupBy(F.col("product_id").alias(f"product_{side}")).agg(F.count(F.lit(1)).alias(f"_{side}"))
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    together, a, b = F.col("orders_together"), F.col("_a"), F.col("_b")
    return pairs.join(with_product("a"), "product_a").join(with_product("b"), "product_b").select(
        "product_a", "product_b", "orders_together", safe_div(together, a).alias("share_of_a"), safe_div(together, b).alias("share_of_b"),
        safe_div(together * orders, a * b).alias("lift"))


def profit_at_historical_cost(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly profit of completed lines with the cost in force at the sale, beside the profit at today's cost.

    Each product brings its versions as one short sorted list, so a line finds its version without a range join.
    Sales before a product's first version take that version.
    """
    versions = history.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", "cost"))).alias("_versions"))
    lines = enriched.where("order_complete").select(
        "product_id", "order_date", "category_group", "unit_price", "product_cost", "item_gross_profit")
    in_force = F.filter("_versions", lambda v: v["valid_from"] <= F.col("order_date"))
    version = F.coalesce(F.try_element_at(in_force, F.lit(-1)), F.get("_versions", F.lit(0)))
    costed = lines.join(versions, "product_id", "left").withColumn("_cost", version["cost"])
    return costed.groupBy(F.to_date(F.date_trunc("month", "order_date")).alias("order_month"), "category_group").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("unit_price")).alias("revenue"),
        money_sum(F.col("item_gross_profit")).alias("current_profit"),
        money_sum(F.col("unit_price") - F.col("_cost")).alias("restated_profit"),
        F.count_if(~F.col("_cost").eqNullSafe(F.col("product_cost"))).alias("changed_lines"))
