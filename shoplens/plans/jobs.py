"""Query entry points: each takes ``(spark, location)`` and returns one result DataFrame.

``location`` is the folder holding the raw tables (``<name>.parquet`` each).
Every entry point builds the models it needs from those tables in a single
lazy plan and returns exactly the published columns of its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, utc
from shoplens.operators import analytics, buyers, clickstream, customers, enrich, history, merchandising, monitoring, orders
from shoplens.operators import predictions, products, quality, reports, revenue, visits
from shoplens.operators.cleaning import dedupe_by_recency, mark_orphans, split_orphans
from shoplens.operators.staging import latest_n
from shoplens.plans import refresh
from shoplens.plans.models import ShopModels
from shoplens.plans.storage import write_table
from shoplens.sources import load_lookup, read_source, read_sources, run_folder, validate_source_schemas

STAGE_USERS_COLUMNS = [
    "user_id", "full_name", "email", "age", "generation", "age_group", "is_domestic", "region",
    "acquisition_channel", "has_invalid_email", "has_invalid_age", "registration_date",
]
STAGE_ORDERS_COLUMNS = [
    "order_id", "user_id", "order_status", "order_date", "is_complete", "is_cancelled", "is_shipped",
    "is_delivered", "is_returned", "hours_to_ship", "delivery_days", "order_day_of_week", "order_day_name",
    "order_time_of_day", "is_weekend", "has_missing_user", "has_invalid_item_count", "is_future_order",
]
STAGE_ORDER_ITEMS_COLUMNS = [
    "order_item_id", "order_id", "user_id", "product_id", "item_status", "order_item_date", "sale_price",
    "quantity", "line_total", "discount_amount", "is_shipped", "is_delivered", "is_returned", "is_complete",
    "is_cancelled", "days_to_ship_item", "has_invalid_price", "has_extreme_price", "has_missing_product",
    "has_missing_user",
]
STAGE_PRODUCTS_COLUMNS = [
    "product_id", "product_name", "category", "brand", "department", "cost", "retail_price", "margin_amount",
    "margin_percentage", "margin_tier", "price_category", "category_group", "brand_tier", "has_invalid_cost",
    "has_negative_margin", "has_missing_name",
]
STAGE_EVENTS_COLUMNS = [
    "event_id", "user_id", "session_id", "sequence_number", "event_timestamp", "event_type", "uri",
    "event_category", "browser_family", "event_hour", "event_day_of_week", "user_state", "user_city",
    "has_missing_user", "has_missing_session",
]

PUBLISHED_COLUMNS = {
    "stage_users": STAGE_USERS_COLUMNS,
    "stage_orders": STAGE_ORDERS_COLUMNS,
    "stage_order_items": STAGE_ORDER_ITEMS_COLUMNS,
    "stage_products": STAGE_PRODUCTS_COLUMNS,
    "stage_events": STAGE_EVENTS_COLUMNS,
    "order_items_enriched": enrich.ORDER_ITEMS_ENRICHED_COLUMNS,
    "user_order_history": customers.USER_ORDER_HISTORY_COLUMNS,
    "product_metrics": products.PRODUCT_METRICS_COLUMNS,
    "dim_users": customers.DIM_USERS_COLUMNS,
    "dim_products": products.DIM_PRODUCTS_COLUMNS,
    "fct_orders": orders.FCT_ORDERS_COLUMNS,
    "fct_daily_revenue": revenue.FCT_DAILY_REVENUE_COLUMNS,
    "customer_cohorts_report": reports.CUSTOMER_COHORTS_COLUMNS,
    "executive_dashboard": reports.EXECUTIVE_DASHBOARD_COLUMNS,
    "product_performance_report": reports.PRODUCT_PERFORMANCE_COLUMNS,
}


def models(spark: SparkSession, location: str, cfg=DEFAULT_CONFIG) -> ShopModels:
    return ShopModels(spark, location, cfg)


def published(m: ShopModels, name: str) -> DataFrame:
    """A model with exactly its published columns, in published order."""
    return getattr(m, name).select(*PUBLISHED_COLUMNS[name])


#: What the published results read of each order and line.
ORDER_INPUTS = (
    "order_id", "user_id", "order_status", "order_date", "order_total", "total_line_items", "returned_amount", "net_order_total", "price_stddev",
)
DASHBOARD_LINES = (
    "order_id", "user_id", "product_id", "order_status", "order_date", "order_complete", "unit_price", "is_returned", "returned_value",
)
PRODUCT_REPORT_INPUTS = ("product_id", "category_group", "total_revenue", "return_rate", "margin_percentage", "revenue_90d")


def with_orders(spark: SparkSession, location: str) -> ShopModels:
    """Models for results on single orders. Lines are read and joined once, for the stored rollup of each order."""
    return models(spark, location).store(run_folder(spark, "orders"), "order_rollup", ORDER_INPUTS)


def stage_users(spark: SparkSession, location: str) -> DataFrame:
    """Cleansed accounts inside the analysis window with age bands, region, channel and flags."""
    return published(models(spark, location), "stage_users")


def stage_orders(spark: SparkSession, location: str) -> DataFrame:
    """Cleansed order headers inside the window with fulfilment times, calendar fields and flags."""
    return published(models(spark, location), "stage_orders")


def stage_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Cleansed order lines inside the window with status flags, shipping days and price flags."""
    return published(models(spark, location), "stage_order_items")


def stage_products(spark: SparkSession, location: str) -> DataFrame:
    """The typed catalogue with margins, price and margin tiers, taxonomy and quality flags."""
    return published(models(spark, location), "stage_products")


def stage_events(spark: SparkSession, location: str) -> DataFrame:
    """Cleansed clickstream inside the window with event category, browser family and flags."""
    return published(models(spark, location), "stage_events")


def order_items_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Valid lines joined to product, order and buyer with profitability and pricing columns."""
    return published(models(spark, location), "order_items_enriched")


def order_item_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Every valid order line with quantity, price, return flag and buyer."""
    return models(spark, location).order_item_bridge


def user_order_history(spark: SparkSession, location: str) -> DataFrame:
    """Per-buyer history over completed-order lines."""
    return published(models(spark, location), "user_order_history")


def product_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Per-product sales metrics over completed-order lines."""
    return published(models(spark, location), "product_metrics")


def dim_users(spark: SparkSession, location: str) -> DataFrame:
    """The customer dimension."""
    return published(models(spark, location), "dim_users")


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    """The product dimension."""
    return published(models(spark, location), "dim_products")


def fct_orders(spark: SparkSession, location: str) -> DataFrame:
    """The order fact."""
    return published(with_orders(spark, location), "fct_orders")


def fct_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """The daily revenue fact."""
    return published(with_orders(spark, location), "fct_daily_revenue")


def customer_cohorts_report(spark: SparkSession, location: str) -> DataFrame:
    """Monthly acquisition cohorts with retention and a quality label."""
    return published(with_orders(spark, location), "customer_cohorts_report")


def executive_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """Monthly executive report, newest month first."""
    folder = run_folder(spark, "dashboard")
    m = models(spark, location).store(folder, "order_items_enriched", DASHBOARD_LINES).store(folder, "order_rollup", ORDER_INPUTS)
    return published(m, "executive_dashboard")


def product_performance_report(spark: SparkSession, location: str) -> DataFrame:
    """Ranked product report, highest revenue first."""
    m = models(spark, location).store(run_folder(spark, "product-report"), "dim_products", PRODUCT_REPORT_INPUTS)
    return published(m, "product_performance_report")


def completed_order_summary(spark: SparkSession, location: str) -> DataFrame:
    """How many completed orders, from how many customers, for how much revenue."""
    return analytics.completed_order_summary(models(spark, location).order_rollup)


def rfm_quintile_segments(spark: SparkSession, location: str) -> DataFrame:
    """Quintile RFM scores and segment names of every buyer."""
    m = models(spark, location)
    return customers.rfm_quintile_segments(m.order_items_enriched, m.cfg)


def rfm_value_summary(spark: SparkSession, location: str) -> DataFrame:
    """Customers per quintile value segment with average lifetime value and orders."""
    return customers.rfm_value_summary(models(spark, location).dim_users)


def latest_orders_dev_sample(spark: SparkSession, location: str, n: int = 50000) -> DataFrame:
    """The newest ``n`` staged orders (the development cut), ties by smaller order id."""
    staged = models(spark, location).stage_orders.select("order_id", "order_date")
    return latest_n(staged, "order_date", "order_id", n)


# ------------------------------------------------------------------ analytics



def monthly_revenue_by_category_group(spark: SparkSession, location: str) -> DataFrame:
    """Monthly revenue, units, orders, buyers and profit per category group with its share."""
    return analytics.monthly_revenue_by_category_group(models(spark, location).order_items_enriched)


def revenue_by_customer_region(spark: SparkSession, location: str) -> DataFrame:
    """Completed-line revenue by the buyer's home region, domestic and international."""
    return analytics.revenue_by_customer_region(models(spark, location).order_items_enriched)


def brand_tier_performance(spark: SparkSession, location: str) -> DataFrame:
    """Completed-line performance per brand tier and price category."""
    return analytics.brand_tier_performance(models(spark, location).order_items_enriched)


def customer_value_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Customers, buyers and lifetime value per acquisition channel and value segment."""
    return analytics.customer_value_by_channel(models(spark, location).dim_users)


def repurchase_interval_profile(spark: SparkSession, location: str) -> DataFrame:
    """Repeat orders grouped by the gap since the buyer's previous order."""
    return analytics.repurchase_interval_profile(with_orders(spark, location).fct_orders)


def delivery_performance_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Delivery speed of delivered orders per buyer region."""
    m = models(spark, location)
    return analytics.delivery_performance_by_region(m.stage_orders, m.stage_users)


def cohort_retention_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Monthly cohort retention of completed orders per acquisition channel."""
    m = with_orders(spark, location)
    return analytics.cohort_retention_by_channel(m.order_rollup, m.stage_users).select(
        "acquisition_channel", "cohort_month", "period_number", "customers", "cohort_size", "retention_rate"
    )


def segment_at_order_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Moves between point-in-time customer segments from one order to the next."""
    return analytics.segment_at_order_transitions(with_orders(spark, location).fct_orders)


def product_return_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Returns of completed lines per category group and department."""
    return analytics.product_return_analysis(models(spark, location).order_items_enriched)


def order_weekday_hour_profile(spark: SparkSession, location: str) -> DataFrame:
    """Order volume and value by day of week and hour."""
    return analytics.order_weekday_hour_profile(models(spark, location).order_rollup)


def category_growth_yoy(spark: SparkSession, location: str) -> DataFrame:
    """Yearly completed revenue per category group with growth over the previous year."""
    return analytics.category_growth_yoy(models(spark, location).order_items_enriched)


def top_customers_by_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    """The 100 customers with the highest lifetime value."""
    return analytics.top_customers_by_lifetime_value(models(spark, location).dim_users)


def product_percentile_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Products tiered by exact revenue percentiles and margin, counted per category and tier."""
    m = models(spark, location)
    return analytics.product_percentile_tiers(m.dim_products, m.order_item_bridge)


def approx_daily_unique_customers(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct buyers per revenue day."""
    return analytics.approx_daily_unique_customers(models(spark, location).order_rollup)


def approx_distinct_sessions_daily(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct sessions and visitors per day."""
    return analytics.approx_distinct_sessions_daily(models(spark, location).stage_events)


def approx_product_revenue_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate revenue cut points used to tier products."""
    m = models(spark, location)
    return analytics.approx_product_revenue_percentiles(m.dim_products, m.order_item_bridge)


def approx_top_products_by_units(spark: SparkSession, location: str) -> DataFrame:
    """The 100 best-selling products by completed units."""
    return analytics.approx_top_products_by_units(models(spark, location).order_items_enriched)


def revenue_cube(spark: SparkSession, location: str) -> DataFrame:
    """Completed lines for every combination of month, category group, region and channel, with all subtotals."""
    m = models(spark, location)
    return analytics.revenue_cube(m.order_items_enriched, m.stage_users)


def late_arrival_revenue(spark: SparkSession, location: str) -> DataFrame:
    """How much of each day's revenue arrived late, to judge whether the refresh looks back far enough."""
    m = models(spark, location)
    return analytics.late_arrival_revenue(m.order_rollup, m.raw("shop_orders"))


def active_customers_rolling(spark: SparkSession, location: str) -> DataFrame:
    """Different buyers of the last 1, 7, 30 and 90 days for every day, from stored bitmaps of each day's buyers."""
    by_day = write_table(buyers.buyers_by_day(models(spark, location).order_rollup), f"{run_folder(spark, 'buyers')}/buyers_by_day")
    return buyers.rolling_buyers(by_day)


# ------------------------------------------------------------------ clickstream


def session_summary(spark: SparkSession, location: str) -> DataFrame:
    """One row per clickstream session."""
    return clickstream.session_summary(models(spark, location).stage_events)


def event_funnel_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily browsing funnel with step conversion rates."""
    return clickstream.event_funnel_daily(models(spark, location).stage_events)


def sessionize_events(spark: SparkSession, location: str) -> DataFrame:
    """Sessions derived from pauses of over 30 minutes, and whether the given session ids agree with them."""
    return visits.derived_sessions(read_source(spark, location, "web_events"))


def channel_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Each month's order revenue credited to the traffic sources of the sessions before the orders."""
    m = models(spark, location)
    return visits.channel_attribution(m.order_rollup, m.stage_events)


def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Product pairs that share orders, with shares and lift, for cross-selling."""
    return merchandising.products_bought_together(models(spark, location).order_items_enriched)


# ------------------------------------------------------------------ predictions


def customer_churn_prediction(spark: SparkSession, location: str, horizon_days: int = 180) -> DataFrame:
    """For each customer with an order: the probability of none in the next ``horizon_days``."""
    m = models(spark, location)
    scored = predictions.purchase_probability(m.order_rollup, m.stage_events, m.cfg.as_of, horizon_days)
    return scored.where("orders > 0").select("user_id", "days_since_order", (1 - F.col("probability")).alias("churn_probability"))


def purchase_propensity_model(spark: SparkSession, location: str, horizon_days: int = 30) -> DataFrame:
    """For each customer who ever bought or browsed: the probability of an order in the next ``horizon_days``."""
    m = models(spark, location)
    scored = predictions.purchase_probability(m.order_rollup, m.stage_events, m.cfg.as_of, horizon_days)
    return scored.select("user_id", F.col("probability").alias("purchase_probability"))


def behavioral_customer_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Customers grouped by what they buy and browse, with the features that part the groups."""
    m = models(spark, location)
    return predictions.behavioural_clusters(predictions.customer_features(m.order_rollup, m.stage_events, m.cfg.as_of))


def product_demand_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Expected units per category for each of the next 28 days."""
    m = models(spark, location)
    return predictions.demand_forecast(m.order_items_enriched, m.cfg.as_of)


# ------------------------------------------------------------------ quality


def _raw(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return read_sources(spark, location, ("shop_users", "shop_orders", "shop_order_items", "shop_products",
                                          "web_events"))


def unique_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Values repeating in columns the raw tables declare unique."""
    return quality.unique_key_violations(_raw(spark, location))


def not_null_violations(spark: SparkSession, location: str) -> DataFrame:
    """NULL counts of the columns the raw tables declare not-null."""
    return quality.not_null_violations(_raw(spark, location))


def orphan_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent."""
    return quality.orphan_key_violations(_raw(spark, location))


def range_violations(spark: SparkSession, location: str) -> DataFrame:
    """Staged ages and sale prices outside their declared ranges."""
    m = models(spark, location)
    return quality.range_violations(m.stage_users, m.stage_order_items)


def data_quality_issue_counts(spark: SparkSession, location: str) -> DataFrame:
    """Records behind the three headline data issues."""
    return quality.data_quality_issue_counts(_raw(spark, location))


def source_freshness_check(spark: SparkSession, location: str) -> DataFrame:
    """Age of each raw table's newest row, graded pass, warn or error."""
    return quality.source_freshness(_raw(spark, location))


def revenue_reconciliation_check(spark: SparkSession, location: str) -> DataFrame:
    """Completed-order revenue of the order fact against raw line prices (1% tolerance)."""
    m = models(spark, location)
    return quality.revenue_reconciliation(m.order_rollup, m.raw("shop_order_items"), m.raw("shop_orders"))


def source_schema_validation(spark: SparkSession, location: str) -> DataFrame:
    """Stored columns of each raw table against its declared schema; a mismatch fails the run."""
    return validate_source_schemas(spark, location, fail_on_mismatch=True)


def column_health_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Daily health metrics of monitored columns as a long table."""
    m = models(spark, location)
    return monitoring.column_health_metrics(m.raw("shop_orders"), m.raw("shop_order_items"))


def column_metrics_by_dimension(spark: SparkSession, location: str) -> DataFrame:
    """The same metrics per order status or sign-up channel, so that a fault in one group shows."""
    m = models(spark, location)
    return monitoring.column_metrics_by_dimension(m.raw("shop_orders"), m.raw("shop_order_items"), m.raw("shop_users"))


def metric_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Daily metrics scored against their preceding 14 values."""
    return monitoring.anomaly_scores(column_health_metrics(spark, location))


def anomaly_sensitivity_latest(spark: SparkSession, location: str) -> DataFrame:
    """Which thresholds the latest value of each monitored series would trip."""
    return monitoring.anomaly_sensitivity(metric_anomaly_scores(spark, location))


def dimension_volume_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Daily row counts per order status, event category and traffic source, with surges and silences flagged."""
    m = models(spark, location)
    counts = monitoring.dimension_volumes(m.stage_orders, "stage_orders", "order_id", "order_date", ["order_status"]).unionByName(
        monitoring.dimension_volumes(m.stage_events, "stage_events", "event_id", "event_timestamp", ["event_category", "traffic_source"]))
    return monitoring.volume_anomalies(counts)


# ------------------------------------------------------------------ lookups and raw-table jobs


def load_segment_rules(spark: SparkSession, location: str) -> DataFrame:
    """The customer segment lookup, typed."""
    return load_lookup(spark, location, "segment_rules")


def load_category_tree(spark: SparkSession, location: str) -> DataFrame:
    """The category lookup with a nullable parent."""
    return load_lookup(spark, location, "category_tree")


def dedupe_users_by_email(spark: SparkSession, location: str) -> DataFrame:
    """The newest account per e-mail address; accounts without an e-mail pass through."""
    users = read_source(spark, location, "shop_users").select("id", "email", "created_at")
    return dedupe_by_recency(users, "email", "created_at", "id")


def quarantine_orphan_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Raw order lines marked as orphans when their order is missing.

    Orphans are written to a quarantine table and the other lines to a clean table;
    the result is both tables read back.
    """
    items = read_source(spark, location, "shop_order_items").select("id", "order_id")
    marked = mark_orphans(items, "order_id", read_source(spark, location, "shop_orders"), "order_id")
    folder = run_folder(spark, "orphan-quarantine")
    clean, held = split_orphans(marked)
    clean = write_table(clean, f"{folder}/clean_order_items")
    held = write_table(held, f"{folder}/quarantined_order_items")
    return clean.unionByName(held)


# ------------------------------------------------------------------ history


def product_snapshot_scd2(spark: SparkSession, location: str) -> DataFrame:
    """Type-2 product history over every extract, then the current catalogue."""
    return refresh.product_snapshot_history(
        spark, read_source(spark, location, "product_extracts"), read_source(spark, location, "shop_products"),
        run_folder(spark, "product-history"),
    ).select(*history.SNAPSHOT_SCHEMA.fieldNames())


def product_history_by_updated_at(spark: SparkSession, location: str) -> DataFrame:
    """Product history versioned by the source's update timestamps."""
    return refresh.product_history_by_updated_at(
        spark, read_source(spark, location, "product_extracts"), run_folder(spark, "product-updates")
    ).select(*history.UPDATED_AT_SCHEMA.fieldNames())


def catalogue_as_of(spark: SparkSession, location: str) -> DataFrame:
    """The catalogue as it stood at 2024-08-15 00:00 UTC, read from the type-2 history."""
    return history.catalogue_as_of(product_snapshot_scd2(spark, location), utc(2024, 8, 15))


def price_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Every list-price change recorded in the type-2 history."""
    return history.price_change_log(product_snapshot_scd2(spark, location))


def profit_at_historical_cost(spark: SparkSession, location: str) -> DataFrame:
    """Monthly gross profit restated with the product cost in force when each line was sold."""
    return merchandising.profit_at_historical_cost(
        models(spark, location).order_items_enriched, product_snapshot_scd2(spark, location))


def full_refresh_run(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild and write every model; one row per written table with its row count."""
    return refresh.full_refresh_run(spark, location)
