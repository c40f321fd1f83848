"""Business reports over the facts and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import ladder, mean_money, money_sum, r2, round_half_away, safe_div
from shoplens.functions.expressions import MONEY
from shoplens.operators.revenue import REVENUE_STATUSES


def completed_order_summary(fct_orders: DataFrame) -> DataFrame:
    """One row: completed orders, distinct buyers and their revenue (2 places)."""
    done = fct_orders.where(F.col("order_status") == "Complete")
    return done.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("user_id").alias("unique_customers"),
        r2(money_sum(F.col("order_total"))).alias("total_revenue"),
    )


def _completed(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("order_complete"))


def monthly_revenue_by_category_group(enriched: DataFrame) -> DataFrame:
    """Monthly revenue, units, orders, buyers and profit per category group, with the group's share."""
    rows = enriched.where(F.col("order_status").isin("Complete", "Shipped", "Processing"))
    cells = rows.groupBy(F.trunc("order_date", "month").alias("month"), "category_group").agg(
        money_sum(F.col("unit_price")).alias("revenue"),
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("customers"),
        money_sum(F.col("item_gross_profit")).alias("gross_profit"),
    )
    # a handful of category groups per month: this window holds a few rows per partition
    month_total = F.sum(F.col("revenue").cast(MONEY)).over(Window.partitionBy("month")).cast("double")
    return cells.withColumn("revenue_share", safe_div(F.col("revenue"), month_total))


def revenue_by_customer_region(enriched: DataFrame) -> DataFrame:
    """Completed-line revenue by the buyer's home region, domestic and international apart."""
    return (
        _completed(enriched)
        .groupBy("is_domestic", "user_region")
        .agg(
            money_sum(F.col("unit_price")).alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("user_id").alias("customers"),
            F.count(F.lit(1)).alias("_lines"),
        )
        .withColumn("avg_item_price", safe_div(F.col("revenue"), F.col("_lines")))
        .drop("_lines")
    )


def brand_tier_performance(enriched: DataFrame) -> DataFrame:
    """Units, revenue, profit, margin and return rate of completed lines per brand tier and price band."""
    return (
        _completed(enriched)
        .groupBy("brand_tier", "price_category")
        .agg(
            F.count(F.lit(1)).alias("units"),
            money_sum(F.col("unit_price")).alias("revenue"),
            money_sum(F.col("item_gross_profit")).alias("gross_profit"),
            F.count_if(F.col("is_returned")).alias("_returned"),
        )
        .withColumns(
            {
                "margin_pct": safe_div(F.col("gross_profit") * 100, F.col("revenue")),
                "return_rate": safe_div(F.col("_returned"), F.col("units")),
            }
        )
        .drop("_returned")
    )


def customer_value_by_channel(dim_users: DataFrame) -> DataFrame:
    """Customers, buyers and lifetime value per acquisition channel and value segment."""
    return dim_users.groupBy("acquisition_channel", "value_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("completed_orders") > 0).alias("buyers"),
        mean_money(F.col("lifetime_value")).alias("avg_lifetime_value"),
        money_sum(F.col("lifetime_value")).alias("total_lifetime_value"),
    )


def repurchase_interval_profile(fct_orders: DataFrame) -> DataFrame:
    """Repeat orders grouped by the gap since the buyer's previous order."""
    gap = F.col("days_since_previous_order")
    timing = ladder(
        [(gap <= 30, "Quick Repeat"), (gap <= 90, "Regular Repeat"), (gap <= 180, "Slow Repeat")], "Long Gap"
    )
    return (
        fct_orders.where(F.col("customer_order_number") > 1)
        .groupBy(timing.alias("repurchase_timing"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("user_id").alias("customers"),
            F.avg(gap).alias("avg_days"),
            mean_money(F.col("order_total")).alias("avg_order_total"),
        )
    )


def delivery_performance_by_region(stage_orders: DataFrame, stage_users: DataFrame) -> DataFrame:
    """Delivery speed of delivered orders by the buyer's region.

    The exact median keeps a count per distinct ``delivery_days`` value, and those
    values are whole days, so its state stays small however many orders a region has.
    """
    delivered = stage_orders.where(F.col("delivery_days").isNotNull()).select("user_id", "delivery_days")
    d = F.col("delivery_days")
    return (
        delivered.join(stage_users.select("user_id", "region"), "user_id")
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(d).alias("avg_delivery_days"),
            F.percentile(d, 0.5).alias("median_delivery_days"),
            F.avg(F.when(d <= 3, 1.0).otherwise(0.0)).alias("fast_share"),
            F.avg(F.when(d > 7, 1.0).otherwise(0.0)).alias("slow_share"),
        )
    )


def cohort_retention_by_channel(fct_orders: DataFrame, stage_users: DataFrame) -> DataFrame:
    """Monthly cohort retention of completed orders per acquisition channel."""
    from shoplens.operators.reports import with_cohorts

    done = fct_orders.where(F.col("order_status") == "Complete").join(
        stage_users.select("user_id", "acquisition_channel"), "user_id", "left"
    )
    cells = (
        with_cohorts(done)
        .groupBy("acquisition_channel", "cohort_month", "period_number")
        .agg(F.count_distinct("user_id").alias("customers"))
    )
    size = F.first(F.when(F.col("period_number") == 0, F.col("customers")), ignorenulls=True).over(
        Window.partitionBy("acquisition_channel", "cohort_month")
    )
    return cells.withColumn("cohort_size", size).withColumn(
        "retention_rate", r2(safe_div(F.col("customers") * 100, F.col("cohort_size")))
    )


def segment_at_order_transitions(fct_orders: DataFrame, vip_threshold: float = 1000.0) -> DataFrame:
    """Moves between point-in-time segments from each order to the buyer's next.

    The previous order's segment follows from this order's own sequence columns (one
    order fewer, and this order's total less spend), so no window over buyers is needed.
    """
    prev_orders = F.col("customer_order_number") - 1
    # a NULL order total (all its prices NULL) added nothing to the running total
    prev_total = F.col("customer_running_total").cast(MONEY) - F.coalesce(F.col("order_total"), F.lit(0.0)).cast(MONEY)
    prev_segment = ladder(
        [(prev_total >= F.lit(vip_threshold), "VIP"), (prev_orders >= 5, "Loyal"), (prev_orders >= 2, "Regular")],
        "New",
    )
    moves = fct_orders.select(
        "user_id",
        F.when(F.col("customer_order_number") == 1, F.lit("First")).otherwise(prev_segment).alias("from_segment"),
        F.col("customer_segment_at_order").alias("to_segment"),
    )
    return moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("user_id").alias("customers")
    )


def product_return_analysis(enriched: DataFrame) -> DataFrame:
    """Returns of completed lines per category group and department."""
    returned = F.col("is_returned")
    return (
        _completed(enriched)
        .groupBy("category_group", "department")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.count_if(returned).alias("returned_units"),
            money_sum(F.col("returned_value")).alias("returned_value"),
            F.coalesce(money_sum(F.when(returned, F.col("item_gross_profit"))), F.lit(0.0)).alias(
                "returned_profit_impact"
            ),
        )
        .withColumn("return_rate", safe_div(F.col("returned_units"), F.col("units")))
        .select("category_group", "department", "units", "returned_units", "return_rate", "returned_value",
                "returned_profit_impact")
    )


def order_weekday_hour_profile(fct_orders: DataFrame) -> DataFrame:
    """Order volume and value by UTC day of week (Sunday 1) and hour."""
    return fct_orders.groupBy(
        F.dayofweek("order_date").cast("long").alias("day_of_week"), F.hour("order_date").cast("long").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("order_total")).alias("revenue"),
        mean_money(F.col("order_total")).alias("avg_order_total"),
        F.count_if(F.col("order_status") == "Complete").alias("completed_orders"),
    )


def category_growth_yoy(enriched: DataFrame) -> DataFrame:
    """Yearly completed revenue per category group against the previous calendar year.

    The previous year is found by value (a range frame of exactly one year back), not
    by row, so a missing year gives NULL instead of an older year.
    """
    yearly = (
        _completed(enriched)
        .groupBy(F.year("order_date").cast("long").alias("year"), "category_group")
        .agg(money_sum(F.col("unit_price")).alias("revenue"))
    )
    prev = F.sum("revenue").over(Window.partitionBy("category_group").orderBy("year").rangeBetween(-1, -1))
    return yearly.withColumn("prev_year_revenue", prev).withColumn(
        "yoy_growth", safe_div(F.col("revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue"))
    )


def top_customers_by_lifetime_value(dim_users: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest lifetime value, ranked (ties by smaller id).

    ``orderBy().limit(n)`` plans as a top-k: each task keeps its best ``n`` rows, so the
    final ranking window only ever sees ``n`` rows.
    """
    top = dim_users.select("user_id", "lifetime_value", "completed_orders", "value_segment").orderBy(
        F.col("lifetime_value").desc_nulls_last(), F.col("user_id")
    ).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("user_id")))
    return top.select(rank.cast("long").alias("rank"), "user_id", "lifetime_value", "completed_orders", "value_segment")


def unreturned_product_revenue(dim_products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per product of the dimension, revenue of its unreturned bridge lines (products without any left out)."""
    revenue = (
        bridge.where(~F.col("is_returned"))
        .groupBy("product_id")
        .agg(money_sum(F.col("unit_price")).alias("revenue"), F.count(F.lit(1)).alias("_lines"))
        .drop("_lines")
    )
    return revenue.join(dim_products.select("product_id", "category", "margin_percentage"), "product_id")


def exact_percentiles(df: DataFrame, value: str, key: str, quantiles: dict[str, float]) -> DataFrame:
    """One row of exact continuous percentiles (linear interpolation) of ``value``.

    Rows are numbered by the distributed ranking; each cut point only needs the two
    rows around its position, picked out by a global aggregate, so no task ever holds
    all values.
    """
    from shoplens.functions import add_global_row_number

    ranked = add_global_row_number(
        df.where(F.col(value).isNotNull()).select(key, value),
        [F.col(value).asc(), F.col(key).asc()],
        out="_rn",
        total_out="_n",
    )
    aggs = [F.max("_n").alias("_n")]
    for name, q in quantiles.items():
        pos = F.lit(1.0) + F.lit(q) * (F.col("_n") - 1)
        aggs.append(F.max(F.when(F.col("_rn") == F.floor(pos), F.col(value))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col("_rn") == F.ceil(pos), F.col(value))).alias(f"_{name}_hi"))
    picked = ranked.agg(*aggs)
    out = []
    for name, q in quantiles.items():
        pos = F.lit(1.0) + F.lit(q) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        out.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)


def product_percentile_tiers(dim_products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Tier products by percentiles of unreturned revenue and margin; count them per category and tier."""
    revenue = unreturned_product_revenue(dim_products, bridge)
    cuts = exact_percentiles(revenue, "revenue", "product_id", {"p30": 0.3, "p70": 0.7, "p90": 0.9})
    # the cut points are one global aggregate row: a broadcast of exactly one row
    tiered = revenue.withColumn("_k", F.lit(0)).join(F.broadcast(cuts.withColumn("_k", F.lit(0))), "_k")
    rev = F.col("revenue")
    margin = F.col("margin_percentage") / 100
    tiered = tiered.withColumn("margin", margin).withColumn(
        "performance_tier",
        ladder(
            [
                ((rev >= F.col("p90")) & (F.col("margin") >= 0.3), "Star"),
                (rev >= F.col("p70"), "High Performer"),
                (rev >= F.col("p30"), "Good"),
            ],
            "Average",
        ),
    )
    return (
        tiered.groupBy("category", "performance_tier")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            round_half_away(money_sum(rev), 0).alias("category_revenue"),
            round_half_away(F.avg("margin") * 100, 1).alias("avg_margin_pct"),
        )
        .orderBy(F.col("category").asc_nulls_first(), F.col("category_revenue").desc_nulls_last())
    )


# ------------------------------------------------------------------ approximate dashboards

#: A sketch of 2^14 registers keeps small counts nearly exact and errs by under 1% on large ones.
SKETCH_BITS = 14


def _distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))


def approx_daily_unique_customers(fct_orders: DataFrame) -> DataFrame:
    """Approximate distinct buyers per revenue day (mergeable partial sketches)."""
    return (
        fct_orders.where(F.col("order_status").isin("Complete", "Shipped", "Processing"))
        .groupBy(F.to_date("order_date").alias("revenue_date"))
        .agg(F.coalesce(_distinct("user_id"), F.lit(0)).alias("approx_unique_customers"))
    )


def approx_distinct_sessions_daily(stage_events: DataFrame) -> DataFrame:
    """Approximate distinct sessions and visitors per UTC day of clickstream."""
    return stage_events.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.coalesce(_distinct("session_id"), F.lit(0)).alias("approx_sessions"),
        F.coalesce(_distinct("user_id"), F.lit(0)).alias("approx_users"),
    )


def approx_product_revenue_percentiles(dim_products: DataFrame, bridge: DataFrame) -> DataFrame:
    """Approximate 30th, 70th and 90th percentiles of unreturned product revenue (mergeable sketches)."""
    revenue = unreturned_product_revenue(dim_products, bridge)
    p = F.percentile_approx("revenue", [0.3, 0.7, 0.9], 10000)
    return revenue.agg(p.alias("_p")).select(
        F.col("_p")[0].alias("p30"), F.col("_p")[1].alias("p70"), F.col("_p")[2].alias("p90")
    )


def approx_top_products_by_units(enriched: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best-selling products by completed units.

    Units are counted per product with map-side partial aggregation, so the shuffle
    carries one row per product per task; the counts are exact, well inside the error
    a heavy-hitter monitor allows, and the top ``n`` is a top-k.
    """
    units = _completed(enriched).groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_units"))
    return units.orderBy(F.col("approx_units").desc(), F.col("product_id")).limit(n)


CUBE_DIMENSIONS = ("order_month", "category_group", "user_region", "acquisition_channel")


def revenue_cube(enriched: DataFrame, users: DataFrame) -> DataFrame:
    """Completed lines for every combination of month, category group, region and channel, with all subtotals.

    ``grouped_by`` names the dimensions of a row; the others are NULL. Distinct counts are exact at every level.
    """
    lines = enriched.where("order_complete").select(
        "user_id", "order_id", "category_group", "user_region", "unit_price", "item_gross_profit",
        F.trunc("order_date", "month").alias("order_month"))
    lines = lines.join(users.select("user_id", "acquisition_channel"), "user_id", "left")
    level = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS]).alias("grouped_by")
    money = lines.cube(*CUBE_DIMENSIONS).agg(
        level, F.count(F.lit(1)).alias("units"), money_sum(F.col("unit_price")).alias("revenue"),
        money_sum(F.col("item_gross_profit")).alias("gross_profit"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"))
    return money.select("grouped_by", *CUBE_DIMENSIONS, "units", "orders", "buyers", "revenue", "gross_profit")


def late_arrival_revenue(fct_orders: DataFrame, headers: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Per revenue day: how much had reached the warehouse on the same day, within the lookback, and within 30 days."""
    arrived = headers.select("order_id", F.to_date("loaded_at").alias("_arrived"))
    total = F.coalesce("order_total", F.lit(0.0))
    rows = fct_orders.where(F.col("order_status").isin(*REVENUE_STATUSES)).join(arrived, "order_id").select(
        F.to_date("order_date").alias("revenue_date"), total.alias("total"), F.datediff("_arrived", F.to_date("order_date")).cast("long").alias("delay"))
    within = lambda days: money_sum(F.when(F.col("delay") <= days, F.col("total")).otherwise(F.lit(0.0)))
    late = F.col("delay") > lookback_days
    return rows.groupBy("revenue_date").agg(
        money_sum(F.col("total")).alias("final_revenue"), within(0).alias("revenue_same_day"),
        within(lookback_days).alias(f"revenue_{lookback_days}_days"), within(30).alias("revenue_30_days"),
        F.count_if(late).alias("late_orders"),
        safe_div(money_sum(F.when(late, F.col("total")).otherwise(F.lit(0.0))), money_sum(F.col("total"))).alias("late_share"),
        F.max("delay").alias("longest_delay"))
