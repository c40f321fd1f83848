"""Reports: customer cohorts, the monthly executive dashboard and ranked product performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.functions import add_rankings, ladder, mean_money, money_sum, r2, safe_div


def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def with_cohorts(completed_orders: DataFrame) -> DataFrame:
    """Add ``cohort_month`` (month of the buyer's first row) and ``period_number`` (months since).

    The first month comes from a grouped ``min`` (combined map-side, so a busy buyer costs one
    partial row per task) joined back on the buyer, rather than a window over each buyer.
    """
    firsts = completed_orders.groupBy("user_id").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    return completed_orders.join(firsts, "user_id").withColumn(
        "period_number",
        (_month_index(F.col("order_date")) - _month_index(F.col("cohort_month"))).cast("long"),
    )


def cohort_matrix(fct_orders: DataFrame) -> DataFrame:
    """Completed orders by acquisition month and months since, with period-0 cohort values."""
    done = with_cohorts(fct_orders.where(F.col("order_status") == "Complete"))
    cells = done.groupBy("cohort_month", "period_number").agg(
        F.count_distinct("user_id").alias("customers"),
        money_sum(F.col("order_total")).alias("revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        mean_money(F.col("order_total")).alias("avg_revenue_per_customer"),
    )
    # one row per (cohort, period): these windows see a handful of rows per cohort
    by_cohort = Window.partitionBy("cohort_month").orderBy("period_number")
    initial = by_cohort.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def period0(c):
        return F.first(F.when(F.col("period_number") == 0, F.col(c)), ignorenulls=True).over(initial)

    return cells.withColumns(
        {
            "cohort_size": period0("customers"),
            "cohort_initial_revenue": period0("revenue"),
            "cohort_avg_initial_order": period0("avg_revenue_per_customer"),
            "previous_period_customers": F.lag("customers").over(by_cohort),
        }
    )


def rpt_customer_cohorts(fct_orders: DataFrame) -> DataFrame:
    cells = cohort_matrix(fct_orders)
    retention = F.col("customers") * 100 / F.col("cohort_size")
    p = F.col("period_number")

    def quality(period, strong, good):
        return (
            p == period,
            ladder(
                [(retention >= strong, f"Strong Month {period}"), (retention >= good, f"Good Month {period}")],
                f"Weak Month {period}",
            ),
        )

    return cells.withColumns(
        {
            "retention_rate": r2(safe_div(F.col("customers") * 100, F.col("cohort_size"))),
            "revenue_retention_multiple": r2(safe_div(F.col("revenue"), F.col("cohort_initial_revenue"))),
            "avg_orders_per_retained_customer": r2(safe_div(F.col("total_orders"), F.col("customers"))),
            "period_retention_rate": r2(safe_div(F.col("customers") * 100, F.col("previous_period_customers"))),
            "cohort_quality": ladder(
                [(p == 0, "Initial"), quality(1, 30, 20), quality(6, 15, 10), quality(12, 10, 5)], "Standard"
            ),
        }
    ).orderBy("cohort_month", "period_number")


CUSTOMER_COHORTS_COLUMNS = [
    "cohort_month", "period_number", "customers", "revenue", "total_orders", "cohort_size",
    "retention_rate", "previous_period_customers", "period_retention_rate", "cohort_quality",
]


# ------------------------------------------------------------------ executive dashboard


def monthly_kpis(daily: DataFrame) -> DataFrame:
    """Sums and unweighted means of daily values per month."""
    return daily.groupBy(F.trunc("revenue_date", "month").alias("metric_month")).agg(
        money_sum(F.col("total_revenue")).alias("monthly_revenue"),
        money_sum(F.col("net_revenue")).alias("monthly_net_revenue"),
        F.sum("unique_customers").alias("monthly_active_customers"),
        F.sum("new_customers").alias("monthly_new_customers"),
        F.sum("total_orders").alias("monthly_orders"),
        F.avg("avg_order_value").alias("monthly_avg_order_value"),
        F.avg("gross_margin_rate").alias("monthly_gross_margin_rate"),
        F.avg("return_rate").alias("monthly_return_rate"),
        F.avg("cancellation_rate").alias("monthly_cancellation_rate"),
        F.avg("fast_delivery_rate").alias("monthly_fast_delivery_rate"),
    )


def customer_base_kpis(dim_users: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row stamped with the month of ``as_of``."""
    seg = F.col("activity_segment")
    return dim_users.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("value_segment") == "VIP").alias("vip_customers"),
        F.count_if(seg == "Active").alias("active_customers"),
        F.count_if(seg == "At Risk").alias("at_risk_customers"),
        F.count_if(seg == "Churned").alias("churned_customers"),
        mean_money(F.col("lifetime_value")).alias("avg_customer_ltv"),
        F.avg(F.when(F.col("total_orders") > 0, F.col("total_orders"))).alias("avg_orders_per_customer"),
    ).withColumn("metric_month", F.trunc(F.lit(cfg.today), "month"))


def product_base_kpis(dim_products: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    inv = F.col("inventory_status")
    return dim_products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(inv == "Hot").alias("hot_products"),
        F.count_if(inv == "Dead Stock").alias("dead_stock_products"),
        F.count_if(F.col("performance_tier") == "Star").alias("star_products"),
        F.avg(F.when(F.col("total_revenue") > 0, F.col("return_rate"))).alias("avg_product_return_rate"),
    ).withColumn("metric_month", F.trunc(F.lit(cfg.today), "month"))


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Values 1 and 12 **rows** earlier; missing months shift them."""
    # one row per month: bounded by the calendar, not the data
    w = Window.orderBy("metric_month")
    now = F.col("monthly_revenue")
    return monthly.withColumns(
        {
            "prev_month_revenue": F.lag("monthly_revenue", 1).over(w),
            "same_month_ly_revenue": F.lag("monthly_revenue", 12).over(w),
        }
    ).withColumns(
        {
            "revenue_growth_mom": r2(safe_div(now - F.col("prev_month_revenue"), F.col("prev_month_revenue")) * 100),
            "revenue_growth_yoy": r2(
                safe_div(now - F.col("same_month_ly_revenue"), F.col("same_month_ly_revenue")) * 100
            ),
        }
    )


def rpt_executive_dashboard(
    daily: DataFrame, dim_users: DataFrame, dim_products: DataFrame, cfg: RunConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Monthly revenue with growth, and customer and product counts on the month of ``as_of`` only."""
    monthly = monthly_growth(monthly_kpis(daily))
    # both KPI frames are single global aggregates: exactly one row each
    cust = F.broadcast(customer_base_kpis(dim_users, cfg).drop("churned_customers", "avg_orders_per_customer"))
    prod = F.broadcast(product_base_kpis(dim_products, cfg))
    out = monthly.join(cust, "metric_month", "left").join(prod, "metric_month", "left")
    return out.withColumns(
        {
            "revenue_per_new_customer": r2(safe_div(F.col("monthly_revenue"), F.col("monthly_new_customers"))),
            "new_customer_rate": r2(safe_div(F.col("monthly_new_customers") * 100, F.col("total_customers"))),
            "customer_activity_rate": r2(safe_div(F.col("active_customers") * 100, F.col("total_customers"))),
            "hot_product_rate": r2(safe_div(F.col("hot_products") * 100, F.col("total_products"))),
            "dead_stock_rate": r2(safe_div(F.col("dead_stock_products") * 100, F.col("total_products"))),
        }
    ).orderBy(F.col("metric_month").desc())


EXECUTIVE_DASHBOARD_COLUMNS = [
    "metric_month", "monthly_revenue", "monthly_orders", "monthly_new_customers", "monthly_active_customers",
    "monthly_avg_order_value", "prev_month_revenue", "same_month_ly_revenue", "revenue_growth_mom",
    "revenue_growth_yoy", "revenue_per_new_customer", "total_customers", "vip_customers", "total_products",
    "hot_products",
]


# ------------------------------------------------------------------ product performance


#: Rankings of products, best first: what they are ranked within, and by what.
PRODUCT_RANKINGS = {
    "revenue_rank_in_category": ("category_group", "total_revenue"),
    "units_rank_in_category": ("category_group", "total_units_sold"),
    "overall_revenue_rank": (None, "total_revenue"),
    "return_rate_rank": (None, "coalesce(-return_rate, double('infinity'))"),
}


def product_rankings(dim_products: DataFrame, ranks: Sequence[str] = tuple(PRODUCT_RANKINGS)) -> DataFrame:
    """Products with revenue, ranked within their category group and overall, with their group's totals.

    Ranks are exact row numbers (ties by smaller product id) from the distributed
    ranking, so no rank needs all products in one task.
    """
    sold = dim_products.where(F.col("total_revenue") > 0)
    totals = sold.groupBy("category_group").agg(
        money_sum(F.col("total_revenue")).alias("category_total_revenue"), F.count(F.lit(1)).alias("products_in_category"))
    return add_rankings(sold, "product_id", {r: PRODUCT_RANKINGS[r] for r in ranks}).join(totals, "category_group")


def rpt_product_performance(dim_products: DataFrame) -> DataFrame:
    ranked = product_rankings(dim_products, ("revenue_rank_in_category", "overall_revenue_rank"))
    rank = F.col("revenue_rank_in_category")
    overall = F.col("overall_revenue_rank")
    rev, rev90 = F.col("total_revenue"), F.col("revenue_90d")
    return ranked.withColumns(
        {
            "category_revenue_share": r2(safe_div(rev * 100, F.col("category_total_revenue"))),
            "category_performance_tier": ladder(
                [
                    (rank <= 3, "Top 3 in Category"),
                    (rank <= 10, "Top 10 in Category"),
                    (rank <= F.col("products_in_category") * F.lit(0.2), "Top 20% in Category"),
                ],
                "Bottom 80% in Category",
            ),
            "overall_performance_tier": ladder(
                [(overall <= 100, "Top 100 Overall"), (overall <= 500, "Top 500 Overall")], "Long Tail"
            ),
            "recent_activity_level": ladder(
                [
                    (rev90 > rev * F.lit(0.5), "High Recent Activity"),
                    (rev90 > rev * F.lit(0.2), "Moderate Recent Activity"),
                    (rev90 > 0, "Low Recent Activity"),
                ],
                "No Recent Activity",
            ),
            "high_return_flag": F.coalesce(F.col("return_rate") > 0.1, F.lit(False)),
            "low_margin_flag": F.coalesce(F.col("margin_percentage") < 20, F.lit(False)),
            "discontinued_flag": F.coalesce((rev90 == 0) & (rev > 1000), F.lit(False)),
        }
    ).orderBy(rev.desc_nulls_last(), F.col("product_id"))


PRODUCT_PERFORMANCE_COLUMNS = [
    "product_id", "category_group", "total_revenue", "revenue_rank_in_category", "overall_revenue_rank",
    "category_total_revenue", "products_in_category", "category_revenue_share", "category_performance_tier",
    "overall_performance_tier", "high_return_flag", "low_margin_flag", "discontinued_flag",
]
