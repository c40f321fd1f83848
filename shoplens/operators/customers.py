"""Customer analytics: purchase history, the customer dimension and RFM scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.functions import add_ntile, calendar_days, elapsed_days, ladder, mean_money, money_sum, r2, round_half_away

NO_ORDER_DAYS = 999999  # days_since_last_order of a customer who never bought


def _g(num, den):
    """Rounded ratio when the divisor is positive, else 0."""
    return F.when(den > 0, r2(num / den)).otherwise(F.lit(0.0))


def _null_aware_min(c: str):
    """Alphabetical minimum that is NULL as soon as one value is NULL (NULL sorts first)."""
    return F.when(F.count_if(F.col(c).isNull()) == 0, F.min(c))


def customer_purchase_totals(completed: DataFrame) -> DataFrame:
    """Per buyer over completed-order lines. A customer's "orders" here are order lines, by definition."""
    price = F.col("unit_price")
    status = F.col("order_status")
    returned = F.col("is_returned")
    pc = F.col("price_category")
    return completed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == "Complete").alias("completed_orders"),
        F.count_if(status == "Cancelled").alias("cancelled_orders"),
        F.count_if(status == "Returned").alias("returned_orders"),
        F.count_if(returned).alias("orders_with_returns"),
        money_sum(price).alias("lifetime_value"),
        money_sum(F.when(~returned, price).otherwise(F.lit(0.0))).alias("net_lifetime_value"),
        money_sum(F.col("item_gross_profit")).alias("lifetime_gross_profit"),
        money_sum(F.col("returned_value")).alias("total_returned_value"),
        mean_money(price).alias("avg_item_value"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_if(F.col("delivery_days") <= 3).alias("fast_deliveries"),
        F.count_distinct("product_id").alias("unique_products_purchased"),
        F.count_distinct("category").alias("unique_categories_purchased"),
        F.count_distinct("brand").alias("unique_brands_purchased"),
        F.count_distinct("department").alias("unique_departments_purchased"),
        F.count_distinct(F.to_date("order_date")).alias("unique_order_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("is_weekend")).alias("weekend_orders"),
        F.count_if(F.col("order_time_of_day") == "Evening").alias("evening_orders"),
        F.count_if(pc == "Luxury").alias("luxury_items"),
        F.count_if(pc == "Premium").alias("premium_items"),
        F.count_if(pc == "Budget").alias("budget_items"),
        F.count_if(F.col("brand_tier") == "Premium").alias("premium_brand_items"),
        # "preferred" is defined as the alphabetically first value, not the most frequent
        _null_aware_min("category_group").alias("preferred_category"),
        _null_aware_min("brand").alias("preferred_brand"),
    )


def user_order_history(enriched: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Purchase history of every buyer with a completed-order line, with derived rates."""
    totals = customer_purchase_totals(enriched.where(F.col("order_complete")))
    n = F.col("total_orders")
    tenure = F.col("customer_tenure_days")
    return totals.withColumn(
        "customer_tenure_days", elapsed_days(F.col("first_order_date"), F.col("last_order_date"))
    ).withColumns(
        {
            "days_since_last_order": calendar_days(F.to_date("last_order_date"), F.lit(cfg.today)),
            "orders_per_year": _g(n * 365, tenure),
            "orders_per_month": F.when(tenure > 30, r2(n * 30 / tenure)).otherwise(n.cast("double")),
            "avg_order_value": _g(F.col("lifetime_value"), F.col("completed_orders")),
            "avg_margin_pct": _g(F.col("lifetime_gross_profit") * 100, F.col("lifetime_value")),
            "return_rate": _g(F.col("orders_with_returns") * 100, n),
            "weekend_order_pct": _g(F.col("weekend_orders") * 100, n),
            "fast_delivery_pct": _g(F.col("fast_deliveries") * 100, F.col("completed_orders")),
            "product_diversity_score": _g(F.col("unique_products_purchased"), n),
            "premium_propensity_pct": _g((F.col("luxury_items") + F.col("premium_items")) * 100, n),
        }
    )


USER_ORDER_HISTORY_COLUMNS = [
    "user_id", "total_orders", "completed_orders", "lifetime_value", "net_lifetime_value",
    "total_returned_value", "orders_with_returns", "unique_products_purchased", "first_order_date",
    "last_order_date", "customer_tenure_days", "days_since_last_order", "avg_order_value", "return_rate",
    "orders_per_month", "preferred_category", "preferred_brand",
]


def customer_segments(df: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Value, activity and frequency segments. A one-line buyer is Medium Frequency."""
    ltv, done = F.col("lifetime_value"), F.col("completed_orders")
    days, opm = F.col("days_since_last_order"), F.col("orders_per_month")
    return df.withColumns(
        {
            "value_segment": ladder(
                [(ltv >= F.lit(cfg.vip_threshold), "VIP"), (done >= 5, "Loyal"), (done >= 2, "Regular"), (done == 1, "New")],
                "Prospect",
            ),
            "activity_segment": ladder(
                [
                    (days <= cfg.active_days, "Active"),
                    (days <= 180, "At Risk"),
                    (days <= 365, "Dormant"),
                    (days < NO_ORDER_DAYS, "Churned"),
                ],
                "Prospect",
            ),
            "frequency_segment": ladder(
                [(opm >= 2, "High Frequency"), (opm >= 0.5, "Medium Frequency"), (opm > 0, "Low Frequency")],
                "One-time",
            ),
        }
    )


def rfm_threshold_scores(df: DataFrame) -> DataFrame:
    """Fixed-threshold recency, frequency and monetary scores 5..1."""
    days, done, ltv = F.col("days_since_last_order"), F.col("completed_orders"), F.col("lifetime_value")

    def score(steps):
        return ladder([(c, v) for c, v in zip(steps, (5, 4, 3, 2))], 1).cast("long")

    return df.withColumns(
        {
            "recency_score": score([days <= 30, days <= 90, days <= 180, days <= 365]),
            "frequency_score": score([done >= 10, done >= 5, done >= 3, done >= 2]),
            "monetary_score": score([ltv >= 1000, ltv >= 500, ltv >= 200, ltv >= 100]),
        }
    )


def dim_users(users: DataFrame, history: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid staged users (shared e-mails kept) with history, segments and threshold scores.

    Segments and scores read the values before defaults; then missing counts and
    values become 0 and ``days_since_last_order`` becomes 999999.
    """
    valid = users.where(~F.col("has_invalid_email") & ~F.col("has_invalid_age"))
    joined = valid.join(history, "user_id", "left")
    scored = joined.transform(lambda d: customer_segments(d, cfg)).transform(rfm_threshold_scores)
    zero_double = ["lifetime_value", "net_lifetime_value", "total_returned_value", "avg_order_value", "orders_per_month"]
    zero_long = ["completed_orders", "total_orders", "orders_with_returns", "unique_products_purchased"]
    defaults = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero_double}
    defaults.update({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in zero_long})
    defaults["days_since_last_order"] = F.coalesce(F.col("days_since_last_order"), F.lit(NO_ORDER_DAYS).cast("long"))
    return scored.withColumns(defaults)


DIM_USERS_COLUMNS = [
    "user_id", "email", "acquisition_channel", "lifetime_value", "completed_orders", "total_orders",
    "days_since_last_order", "last_order_date", "value_segment", "activity_segment", "frequency_segment",
    "recency_score", "frequency_score", "monetary_score",
]


# ------------------------------------------------------------------ quintile RFM


def rfm_named_segments(scores: DataFrame) -> DataFrame:
    """``rfm_segment`` (the three digits) and its name, first match wins."""
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    name = ladder(
        [
            ((r >= 4) & (f >= 4) & (m >= 4), "Champions"),
            ((r >= 3) & (f >= 4) & (m >= 4), "Loyal Customers"),
            ((r >= 4) & (f <= 2) & (m >= 3), "Potential Loyalists"),
            ((r >= 4) & (f <= 2) & (m <= 2), "New Customers"),
            ((r >= 3) & (f >= 3) & (m >= 3), "Promising"),
            ((r <= 2) & (f >= 3) & (m >= 3), "At Risk"),
            ((r <= 2) & (f <= 2) & (m >= 4), "Cannot Lose Them"),
        ],
        "Others",
    )
    return scores.withColumns(
        {
            "rfm_segment": F.concat(r.cast("string"), f.cast("string"), m.cast("string")),
            "rfm_segment_name": name,
        }
    )


def rfm_quintile_scores(
    df: DataFrame,
    customer: str,
    date: str,
    revenue: str,
    cfg: RunConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Per customer recency (calendar days to today), frequency (rows) and monetary (sum).

    Each score is a global 5-tile (1..5). Tiles come from the distributed exact ranking,
    never from a single-partition window, and ties go to the smaller customer id first.
    """
    per = df.groupBy(customer).agg(
        calendar_days(F.to_date(F.max(date)), F.lit(cfg.today)).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        money_sum(F.col(revenue)).alias("monetary"),
    )
    cid = F.col(customer).asc()
    per = add_ntile(per, [F.col("recency_days").desc_nulls_last(), cid], 5, "recency_score")
    per = add_ntile(per, [F.col("frequency").asc_nulls_first(), cid], 5, "frequency_score")
    per = add_ntile(per, [F.col("monetary").asc_nulls_first(), cid], 5, "monetary_score")
    return per


def rfm_quintile_segments(enriched: DataFrame, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Quintile RFM of every buyer over valid lines of any status, with the segment name."""
    scores = rfm_quintile_scores(enriched, "user_id", "order_date", "unit_price", cfg)
    return rfm_named_segments(scores).select(
        "user_id", "recency_days", "frequency", "monetary", "recency_score", "frequency_score",
        "monetary_score", "rfm_segment", "rfm_segment_name",
    )


def rfm_value_summary(dim: DataFrame) -> DataFrame:
    """Quintile value segments of the customer dimension, summarised per segment."""
    uid = F.col("user_id").asc()
    base = dim.select("user_id", "days_since_last_order", "total_orders", "lifetime_value")
    base = add_ntile(base, [F.col("days_since_last_order").desc_nulls_last(), uid], 5, "r")
    base = add_ntile(base, [F.col("total_orders").asc_nulls_first(), uid], 5, "f")
    base = add_ntile(base, [F.col("lifetime_value").asc_nulls_first(), uid], 5, "m")
    r, f, m = F.col("r"), F.col("f"), F.col("m")
    segment = ladder(
        [
            ((r >= 4) & (f >= 4) & (m >= 4), "VIP"),
            ((r >= 3) & (f >= 3), "Loyal"),
            (r >= 3, "Regular"),
            (r >= 2, "At Risk"),
        ],
        "Churned",
    )
    return (
        base.withColumn("segment", segment)
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            r2(mean_money(F.col("lifetime_value"))).alias("avg_ltv"),
            round_half_away(F.avg("total_orders"), 1).alias("avg_orders"),
        )
        .orderBy(F.col("avg_ltv").desc_nulls_last(), "segment")
    )
