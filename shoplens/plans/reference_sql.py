"""Reference SQL (DuckDB dialect) stating what the main queries return.

The raw tables are registered as views under their own names. Each model is one
CTE; a query's SQL is the CTEs it depends on followed by its final select. Money
is summed as DECIMAL(18,6) and timestamps are read as UTC wall-clock time, as the
Spark models do. Tests compare each query with its SQL.
"""

from __future__ import annotations

_RAW = {
    "raw_users": "SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM shop_users",
    "raw_orders": (
        "SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, shipped_at AT TIME ZONE 'UTC' AS shipped_at, "
        "delivered_at AT TIME ZONE 'UTC' AS delivered_at, returned_at AT TIME ZONE 'UTC' AS returned_at, "
        "loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM shop_orders"
    ),
    "raw_items": (
        "SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, shipped_at AT TIME ZONE 'UTC' AS shipped_at, "
        "delivered_at AT TIME ZONE 'UTC' AS delivered_at, returned_at AT TIME ZONE 'UTC' AS returned_at) "
        "FROM shop_order_items"
    ),
    "raw_events": (
        "SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, loaded_at AT TIME ZONE 'UTC' AS loaded_at) "
        "FROM web_events"
    ),
}

_WINDOW = "BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'"
_AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
_TODAY = "DATE '2025-01-01'"


def _hours(a: str, b: str) -> str:
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 3600000000.0) AS BIGINT)"


def _days(a: str, b: str) -> str:
    return f"CAST(trunc((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def _money(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(18,6))) AS DOUBLE)"


def _mean_money(x: str) -> str:
    return f"({_money(x)} / nullif(count({x}), 0))"


def _r2(x: str) -> str:
    return f"(round(({x}) * 100.0::DOUBLE) / 100.0::DOUBLE)"


_MODELS: dict[str, tuple[tuple[str, ...], str]] = {
    "stage_users": (("raw_users",), f"""
SELECT id AS user_id, first_name, last_name,
  coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
  email, age, gender, state, country, latitude, longitude, traffic_source, created_at AS registration_date,
  CASE WHEN age BETWEEN 13 AND 17 THEN 'Gen Z (13 - 17)' WHEN age BETWEEN 18 AND 24 THEN 'Gen Z (18 - 24)'
       WHEN age BETWEEN 25 AND 40 THEN 'Millennial' WHEN age BETWEEN 41 AND 56 THEN 'Gen X'
       WHEN age BETWEEN 57 AND 75 THEN 'Boomer' WHEN age > 75 THEN 'Silent' ELSE 'Unknown' END AS generation,
  CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
       WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_group,
  coalesce(country = 'USA', false) AS is_domestic,
  CASE WHEN coalesce(country = 'USA', false) THEN state ELSE country END AS region,
  CASE WHEN lower(traffic_source) IN ('google', 'search', 'organic') THEN 'Organic Search'
       WHEN lower(traffic_source) IN ('facebook', 'instagram', 'social') THEN 'Social Media'
       WHEN lower(traffic_source) = 'email' THEN 'Email'
       WHEN lower(traffic_source) IN ('youtube', 'video') THEN 'Video'
       WHEN lower(traffic_source) IN ('display', 'banner') THEN 'Display' ELSE 'Other' END AS acquisition_channel,
  coalesce(email IS NULL OR email = '' OR NOT regexp_matches(email, '^[^@]+@[^@]+\\.[^@]+$'), false) AS has_invalid_email,
  coalesce(age < 13 OR age > 120, false) AS has_invalid_age
FROM raw_users WHERE created_at {_WINDOW}"""),
    "stage_orders": (("raw_orders",), f"""
SELECT order_id, user_id, status AS order_status, created_at AS order_date, num_of_item AS item_count,
  coalesce(status = 'Complete', false) AS is_complete, coalesce(status = 'Cancelled', false) AS is_cancelled,
  shipped_at IS NOT NULL AS is_shipped, delivered_at IS NOT NULL AS is_delivered, returned_at IS NOT NULL AS is_returned,
  {_hours('created_at', 'shipped_at')} AS hours_to_ship, {_days('created_at', 'delivered_at')} AS delivery_days,
  CAST(dayofweek(created_at) + 1 AS BIGINT) AS order_day_of_week, dayname(created_at) AS order_day_name,
  CASE WHEN hour(created_at) BETWEEN 6 AND 11 THEN 'Morning' WHEN hour(created_at) BETWEEN 12 AND 17 THEN 'Afternoon'
       WHEN hour(created_at) BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS order_time_of_day,
  dayofweek(created_at) IN (0, 6) AS is_weekend,
  user_id IS NULL AS has_missing_user, coalesce(num_of_item <= 0, false) AS has_invalid_item_count,
  created_at > {_AS_OF} AS is_future_order
FROM raw_orders WHERE created_at {_WINDOW}"""),
    "stage_order_items": (("raw_items",), f"""
SELECT id AS order_item_id, order_id, user_id, product_id, status AS item_status, created_at AS order_item_date,
  sale_price, CAST(1 AS BIGINT) AS quantity, sale_price AS line_total, 0.0::DOUBLE AS discount_amount,
  shipped_at IS NOT NULL AS is_shipped, delivered_at IS NOT NULL AS is_delivered, returned_at IS NOT NULL AS is_returned,
  coalesce(status = 'Complete', false) AS is_complete, coalesce(status = 'Cancelled', false) AS is_cancelled,
  {_days('created_at', 'shipped_at')} AS days_to_ship_item,
  coalesce(sale_price <= 0, false) AS has_invalid_price, coalesce(sale_price > 10000, false) AS has_extreme_price,
  product_id IS NULL AS has_missing_product, user_id IS NULL AS has_missing_user
FROM raw_items WHERE created_at {_WINDOW}"""),
    "stage_products": ((), """
SELECT id AS product_id, name AS product_name, category, brand, department, cost, retail_price,
  retail_price - cost AS margin_amount,
  CASE WHEN retail_price > 0 THEN """ + _r2("(retail_price - cost) / retail_price * 100.0::DOUBLE") + """ ELSE 0.0 END
    AS margin_percentage,
  CASE WHEN retail_price - cost > 100 THEN 'Premium' WHEN retail_price - cost > 50 THEN 'High'
       WHEN retail_price - cost > 20 THEN 'Standard' WHEN retail_price - cost > 5 THEN 'Economy' ELSE 'Low' END
    AS margin_tier,
  CASE WHEN retail_price >= 200 THEN 'Luxury' WHEN retail_price >= 100 THEN 'Premium'
       WHEN retail_price >= 50 THEN 'Mid-Range' WHEN retail_price >= 20 THEN 'Budget' ELSE 'Economy' END
    AS price_category,
  CASE WHEN contains(lower(category), 'apparel') OR contains(lower(category), 'clothing') THEN 'Apparel'
       WHEN contains(lower(category), 'shoe') OR contains(lower(category), 'footwear') THEN 'Footwear'
       WHEN contains(lower(category), 'accessori') OR contains(lower(category), 'jewelry') THEN 'Accessories'
       WHEN contains(lower(category), 'home') OR contains(lower(category), 'decor') THEN 'Home & Decor'
       WHEN contains(lower(category), 'sport') OR contains(lower(category), 'outdoor') THEN 'Sports & Outdoors'
       ELSE 'Other' END AS category_group,
  CASE WHEN brand IN ('Calvin Klein', 'Diesel', 'Hugo Boss') THEN 'Premium'
       WHEN brand IN ('Adidas', 'Nike', 'Levi''s') THEN 'Popular' ELSE 'Standard' END AS brand_tier,
  coalesce(cost <= 0, false) AS has_invalid_cost, coalesce(retail_price < cost, false) AS has_negative_margin,
  name IS NULL OR regexp_full_match(name, '\\s*') AS has_missing_name
FROM shop_products"""),
    "stage_events": (("raw_events",), f"""
SELECT id AS event_id, user_id, session_id, sequence_number, created_at AS event_timestamp, event_type, uri,
  CASE WHEN event_type = 'home' THEN 'Navigation' WHEN event_type IN ('department', 'category', 'brand') THEN 'Browse'
       WHEN event_type = 'product' THEN 'Product View' WHEN event_type = 'cart' THEN 'Add to Cart'
       WHEN event_type = 'purchase' THEN 'Purchase' ELSE 'Other' END AS event_category,
  CASE WHEN contains(lower(browser), 'chrome') THEN 'Chrome' WHEN contains(lower(browser), 'safari') THEN 'Safari'
       WHEN contains(lower(browser), 'firefox') THEN 'Firefox' WHEN contains(lower(browser), 'edge') THEN 'Edge'
       ELSE 'Other' END AS browser_family,
  CAST(hour(created_at) AS BIGINT) AS event_hour, CAST(dayofweek(created_at) + 1 AS BIGINT) AS event_day_of_week,
  coalesce(state, 'Unknown') AS user_state, coalesce(city, 'Unknown') AS user_city,
  user_id IS NULL AS has_missing_user, session_id IS NULL AS has_missing_session
FROM raw_events WHERE created_at {_WINDOW}"""),
    "order_items_enriched": (("stage_order_items", "stage_products", "stage_orders", "stage_users"), """
SELECT i.order_item_id, i.order_id, i.user_id, i.product_id, i.sale_price AS unit_price, p.cost AS product_cost,
  o.order_status, o.order_date, i.is_returned, o.is_complete AS order_complete, p.category_group, p.brand_tier,
  p.price_category, p.department, u.region AS user_region, u.is_domestic,
  i.sale_price - p.cost AS item_gross_profit,
  CASE WHEN i.sale_price > 0 THEN """ + _r2("(i.sale_price - p.cost) / i.sale_price * 100.0::DOUBLE") + """ ELSE 0.0 END
    AS item_gross_margin_pct,
  CASE WHEN i.sale_price > p.retail_price * 1.05::DOUBLE THEN 'Premium Pricing'
       WHEN i.sale_price < p.retail_price * 0.95::DOUBLE THEN 'Discount Pricing' ELSE 'Standard Pricing' END
    AS pricing_strategy,
  CASE WHEN i.is_returned THEN i.sale_price ELSE 0.0 END AS returned_value,
  p.category, p.brand, p.retail_price, u.state AS user_state, u.age_group AS user_age_group,
  o.is_weekend, o.order_time_of_day, o.delivery_days
FROM stage_order_items i
JOIN stage_products p ON p.product_id = i.product_id
JOIN stage_orders o ON o.order_id = i.order_id
JOIN stage_users u ON u.user_id = i.user_id
WHERE NOT i.has_invalid_price AND NOT i.has_missing_product AND NOT p.has_invalid_cost
  AND NOT p.has_negative_margin AND NOT o.has_missing_user"""),
    "user_order_history": (("order_items_enriched",), f"""
SELECT *,
  {_days('first_order_date', 'last_order_date')} AS customer_tenure_days,
  CAST(date_diff('day', CAST(last_order_date AS DATE), {_TODAY}) AS BIGINT) AS days_since_last_order,
  CASE WHEN completed_orders > 0 THEN {_r2('lifetime_value / completed_orders')} ELSE 0.0 END AS avg_order_value,
  CASE WHEN total_orders > 0 THEN {_r2('orders_with_returns * 100 / total_orders')} ELSE 0.0 END AS return_rate,
  CASE WHEN {_days('first_order_date', 'last_order_date')} > 30
       THEN {_r2('total_orders * 30 / ' + _days('first_order_date', 'last_order_date'))}
       ELSE CAST(total_orders AS DOUBLE) END AS orders_per_month
FROM (
  SELECT user_id, count(*) AS total_orders, count(*) FILTER (WHERE order_status = 'Complete') AS completed_orders,
    {_money('unit_price')} AS lifetime_value,
    {_money('CASE WHEN NOT is_returned THEN unit_price ELSE 0.0 END')} AS net_lifetime_value,
    {_money('returned_value')} AS total_returned_value,
    count(*) FILTER (WHERE is_returned) AS orders_with_returns,
    count(DISTINCT product_id) AS unique_products_purchased,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    CASE WHEN count(*) FILTER (WHERE category_group IS NULL) = 0 THEN min(category_group) END AS preferred_category,
    CASE WHEN count(*) FILTER (WHERE brand IS NULL) = 0 THEN min(brand) END AS preferred_brand
  FROM order_items_enriched WHERE order_complete GROUP BY user_id)"""),
    "product_metrics": (("order_items_enriched",), f"""
SELECT *,
  CASE WHEN q1_sales + q2_sales + q3_sales + q4_sales > 0
       THEN {_r2('q4_sales * 4 / (q1_sales + q2_sales + q3_sales + q4_sales)')} ELSE 0.0 END AS q4_seasonality_index,
  CASE WHEN revenue_90d > 5000 THEN 'Hot' WHEN revenue_90d > 1000 THEN 'Warm' WHEN revenue_90d > 100 THEN 'Cool'
       WHEN revenue_90d > 0 THEN 'Cold' ELSE 'No Recent Sales' END AS recent_performance_status,
  CASE WHEN total_units_sold > 0 THEN {_r2('units_returned * 100 / total_units_sold')} ELSE 0.0 END AS return_rate,
  CASE WHEN unique_customers > 0 THEN {_r2('total_revenue / unique_customers')} ELSE 0.0 END AS revenue_per_customer
FROM (
  SELECT product_id, count(*) AS total_units_sold, count(DISTINCT order_id) AS total_orders,
    count(DISTINCT user_id) AS unique_customers, {_money('unit_price')} AS total_revenue,
    {_money('item_gross_profit')} AS total_gross_profit, count(*) FILTER (WHERE is_returned) AS units_returned,
    min(order_date) AS first_sale_date, max(order_date) AS last_sale_date,
    count(*) FILTER (WHERE quarter(order_date) = 1) AS q1_sales, count(*) FILTER (WHERE quarter(order_date) = 2) AS q2_sales,
    count(*) FILTER (WHERE quarter(order_date) = 3) AS q3_sales, count(*) FILTER (WHERE quarter(order_date) = 4) AS q4_sales,
    coalesce({_money("CASE WHEN order_date >= TIMESTAMP '2024-10-03 00:00:00' THEN unit_price END")}, 0.0) AS revenue_90d,
    {_mean_money('unit_price')} AS avg_selling_price
  FROM order_items_enriched WHERE order_complete GROUP BY product_id)"""),
    "dim_users": (("stage_users", "user_order_history"), """
SELECT u.user_id, u.email, u.acquisition_channel,
  coalesce(h.lifetime_value, 0.0) AS lifetime_value, coalesce(h.completed_orders, 0) AS completed_orders,
  coalesce(h.total_orders, 0) AS total_orders, coalesce(h.days_since_last_order, 999999) AS days_since_last_order,
  h.last_order_date,
  CASE WHEN h.lifetime_value >= 1000 THEN 'VIP' WHEN h.completed_orders >= 5 THEN 'Loyal'
       WHEN h.completed_orders >= 2 THEN 'Regular' WHEN h.completed_orders = 1 THEN 'New' ELSE 'Prospect' END
    AS value_segment,
  CASE WHEN h.days_since_last_order <= 90 THEN 'Active' WHEN h.days_since_last_order <= 180 THEN 'At Risk'
       WHEN h.days_since_last_order <= 365 THEN 'Dormant' WHEN h.days_since_last_order < 999999 THEN 'Churned'
       ELSE 'Prospect' END AS activity_segment,
  CASE WHEN h.orders_per_month >= 2 THEN 'High Frequency' WHEN h.orders_per_month >= 0.5 THEN 'Medium Frequency'
       WHEN h.orders_per_month > 0 THEN 'Low Frequency' ELSE 'One-time' END AS frequency_segment,
  CAST(CASE WHEN h.days_since_last_order <= 30 THEN 5 WHEN h.days_since_last_order <= 90 THEN 4
       WHEN h.days_since_last_order <= 180 THEN 3 WHEN h.days_since_last_order <= 365 THEN 2 ELSE 1 END AS BIGINT)
    AS recency_score,
  CAST(CASE WHEN h.completed_orders >= 10 THEN 5 WHEN h.completed_orders >= 5 THEN 4
       WHEN h.completed_orders >= 3 THEN 3 WHEN h.completed_orders >= 2 THEN 2 ELSE 1 END AS BIGINT) AS frequency_score,
  CAST(CASE WHEN h.lifetime_value >= 1000 THEN 5 WHEN h.lifetime_value >= 500 THEN 4
       WHEN h.lifetime_value >= 200 THEN 3 WHEN h.lifetime_value >= 100 THEN 2 ELSE 1 END AS BIGINT) AS monetary_score
FROM stage_users u LEFT JOIN user_order_history h ON h.user_id = u.user_id
WHERE NOT u.has_invalid_email AND NOT u.has_invalid_age"""),
    "dim_products": (("stage_products", "product_metrics"), """
SELECT p.product_id, p.product_name, p.category_group, p.retail_price, p.margin_percentage, p.category,
  coalesce(m.total_revenue, 0.0) AS total_revenue, coalesce(m.total_units_sold, 0) AS total_units_sold,
  coalesce(m.revenue_90d, 0.0) AS revenue_90d, coalesce(m.return_rate, 0.0) AS return_rate,
  coalesce(m.avg_selling_price, p.retail_price) AS avg_selling_price,
  coalesce(m.recent_performance_status, 'No Sales') AS recent_performance_status,
  CASE WHEN m.total_revenue >= 50000 THEN 'Star' WHEN m.total_revenue >= 20000 THEN 'High Performer'
       WHEN m.total_revenue >= 5000 THEN 'Good Performer' WHEN m.total_revenue >= 1000 THEN 'Average Performer'
       WHEN m.total_revenue > 0 THEN 'Slow Mover' ELSE 'No Sales' END AS performance_tier,
  CASE WHEN m.revenue_90d > 1000 THEN 'Hot' WHEN m.revenue_90d > 100 THEN 'Moving' WHEN m.revenue_90d > 0 THEN 'Slow'
       ELSE 'Dead Stock' END AS inventory_status,
  CASE WHEN m.avg_selling_price > p.retail_price * 1.1::DOUBLE THEN 'Premium Priced'
       WHEN m.avg_selling_price < p.retail_price * 0.9::DOUBLE THEN 'Discounted' ELSE 'Standard Priced' END
    AS pricing_position
FROM stage_products p LEFT JOIN product_metrics m ON m.product_id = p.product_id
WHERE NOT p.has_invalid_cost AND NOT p.has_negative_margin AND NOT p.has_missing_name"""),
    "order_rollup": (("stage_orders", "order_items_enriched"), f"""
SELECT o.order_id, o.user_id, o.order_status, o.order_date, l.order_total, l.total_line_items,
  l.returned_amount, l.net_order_total, l.price_stddev, o.delivery_days, o.order_time_of_day, o.is_weekend
FROM stage_orders o JOIN (
  SELECT order_id, {_money('unit_price')} AS order_total, count(*) AS total_line_items,
    {_money('returned_value')} AS returned_amount,
    {_money('CASE WHEN NOT is_returned THEN unit_price ELSE 0.0 END')} AS net_order_total,
    stddev_samp(unit_price) AS price_stddev
  FROM order_items_enriched GROUP BY order_id) l ON l.order_id = o.order_id
WHERE NOT o.has_missing_user AND NOT o.has_invalid_item_count AND NOT o.is_future_order"""),
    "fct_orders": (("order_rollup",), f"""
SELECT *,
  CASE WHEN customer_running_total >= 1000 THEN 'VIP' WHEN customer_order_number >= 5 THEN 'Loyal'
       WHEN customer_order_number >= 2 THEN 'Regular' ELSE 'New' END AS customer_segment_at_order,
  CASE WHEN order_total >= 200 THEN 'Large' WHEN order_total >= 100 THEN 'Medium' WHEN order_total >= 50 THEN 'Small'
       ELSE 'Micro' END AS order_size_category,
  CASE WHEN customer_order_number = 1 THEN 'First Order'
       WHEN order_total > previous_order_value * 1.2::DOUBLE THEN 'Increasing Value'
       WHEN order_total < previous_order_value * 0.8::DOUBLE THEN 'Decreasing Value' ELSE 'Stable Value' END
    AS value_trend
FROM (
  SELECT *,
    CAST(row_number() OVER w AS BIGINT) AS customer_order_number,
    CAST(sum(CAST(order_total AS DECIMAL(18,6))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
      AS customer_running_total,
    lag(order_date) OVER w AS previous_order_date,
    lag(order_total) OVER w AS previous_order_value,
    {_days('lag(order_date) OVER w', 'order_date')} AS days_since_previous_order
  FROM order_rollup
  WINDOW w AS (PARTITION BY user_id ORDER BY order_date, order_id))"""),
    "fct_daily_revenue": (("fct_orders",), f"""
SELECT *,
  CASE WHEN total_revenue > revenue_30day_avg * 1.2::DOUBLE THEN 'High Performance'
       WHEN total_revenue < revenue_30day_avg * 0.8::DOUBLE THEN 'Low Performance' ELSE 'Normal Performance' END
    AS daily_performance_status
FROM (
  SELECT *,
    avg(total_revenue) OVER (ORDER BY revenue_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7day_avg,
    avg(total_revenue) OVER (ORDER BY revenue_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS revenue_30day_avg,
    lag(total_revenue, 365) OVER (ORDER BY revenue_date) AS revenue_ly,
    (total_revenue - lag(total_revenue, 365) OVER (ORDER BY revenue_date))
      / nullif(lag(total_revenue, 365) OVER (ORDER BY revenue_date), 0) AS revenue_yoy_growth
  FROM (
    SELECT CAST(order_date AS DATE) AS revenue_date, count(*) AS total_orders, {_money('order_total')} AS total_revenue,
      {_money('net_order_total')} AS net_revenue, {_money('returned_amount')} AS total_returns,
      count(DISTINCT user_id) AS unique_customers,
      count(*) FILTER (WHERE customer_order_number = 1) AS new_customers,
      count(*) FILTER (WHERE customer_order_number <> 1) AS returning_customers,
      {_mean_money('order_total')} AS avg_order_value,
      {_money('returned_amount')} / nullif({_money('order_total')}, 0) AS return_rate
    FROM fct_orders WHERE order_status IN ('Complete', 'Shipped', 'Processing')
    GROUP BY CAST(order_date AS DATE)))"""),
}


def _compose(final: str, *needs: str) -> str:
    """``WITH`` every model ``final`` needs (dependencies first), then ``final``."""
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        deps = _MODELS[name][0] if name in _MODELS else ()
        for d in deps:
            visit(d)
        order.append(name)

    for n in needs:
        visit(n)
    ctes = [f"{n} AS ({_RAW[n] if n in _RAW else _MODELS[n][1]})" for n in order]
    return "WITH " + ",\n".join(ctes) + "\n" + final


STAGED_USERS_SQL = _compose(
    "SELECT user_id, full_name, email, age, generation, age_group, is_domestic, region, acquisition_channel, "
    "has_invalid_email, has_invalid_age, registration_date FROM stage_users", "stage_users")
STAGED_ORDERS_SQL = _compose(
    "SELECT order_id, user_id, order_status, order_date, is_complete, is_cancelled, is_shipped, is_delivered, "
    "is_returned, hours_to_ship, delivery_days, order_day_of_week, order_day_name, order_time_of_day, is_weekend, "
    "has_missing_user, has_invalid_item_count, is_future_order FROM stage_orders", "stage_orders")
STAGED_ORDER_ITEMS_SQL = _compose(
    "SELECT order_item_id, order_id, user_id, product_id, item_status, order_item_date, sale_price, quantity, "
    "line_total, discount_amount, is_shipped, is_delivered, is_returned, is_complete, is_cancelled, "
    "days_to_ship_item, has_invalid_price, has_extreme_price, has_missing_product, has_missing_user "
    "FROM stage_order_items", "stage_order_items")
STAGED_PRODUCTS_SQL = _compose(
    "SELECT product_id, product_name, category, brand, department, cost, retail_price, margin_amount, "
    "margin_percentage, margin_tier, price_category, category_group, brand_tier, has_invalid_cost, "
    "has_negative_margin, has_missing_name FROM stage_products", "stage_products")
STAGED_EVENTS_SQL = _compose(
    "SELECT event_id, user_id, session_id, sequence_number, event_timestamp, event_type, uri, event_category, "
    "browser_family, event_hour, event_day_of_week, user_state, user_city, has_missing_user, has_missing_session "
    "FROM stage_events", "stage_events")
ENRICHED_ORDER_ITEMS_SQL = _compose(
    "SELECT order_item_id, order_id, user_id, product_id, unit_price, product_cost, order_status, order_date, "
    "is_returned, order_complete, category_group, brand_tier, price_category, department, user_region, is_domestic, "
    "item_gross_profit, item_gross_margin_pct, pricing_strategy, returned_value FROM order_items_enriched",
    "order_items_enriched")
ORDER_ITEM_BRIDGE_SQL = _compose(
    "SELECT order_item_id, order_id, product_id, user_id, CAST(1 AS BIGINT) AS quantity, unit_price, is_returned "
    "FROM order_items_enriched", "order_items_enriched")
USER_ORDER_HISTORY_SQL = _compose(
    "SELECT user_id, total_orders, completed_orders, lifetime_value, net_lifetime_value, total_returned_value, "
    "orders_with_returns, unique_products_purchased, first_order_date, last_order_date, customer_tenure_days, "
    "days_since_last_order, avg_order_value, return_rate, orders_per_month, preferred_category, preferred_brand "
    "FROM user_order_history", "user_order_history")
PRODUCT_METRICS_SQL = _compose(
    "SELECT product_id, total_units_sold, total_orders, unique_customers, total_revenue, total_gross_profit, "
    "units_returned, first_sale_date, last_sale_date, q1_sales, q2_sales, q3_sales, q4_sales, q4_seasonality_index, "
    "revenue_90d, recent_performance_status, return_rate, revenue_per_customer FROM product_metrics",
    "product_metrics")
CUSTOMER_DIMENSION_SQL = _compose("SELECT * FROM dim_users", "dim_users")
PRODUCT_DIMENSION_SQL = _compose(
    "SELECT product_id, product_name, category_group, retail_price, margin_percentage, total_revenue, "
    "total_units_sold, revenue_90d, return_rate, avg_selling_price, recent_performance_status, performance_tier, "
    "inventory_status, pricing_position FROM dim_products", "dim_products")
ORDER_FACT_SQL = _compose(
    "SELECT order_id, user_id, order_status, order_date, order_total, total_line_items, returned_amount, "
    "net_order_total, price_stddev, customer_order_number, customer_running_total, previous_order_date, "
    "days_since_previous_order, customer_segment_at_order, order_size_category, value_trend FROM fct_orders",
    "fct_orders")
DAILY_REVENUE_FACT_SQL = _compose(
    "SELECT revenue_date, total_orders, total_revenue, net_revenue, total_returns, unique_customers, new_customers, "
    "returning_customers, avg_order_value, return_rate, revenue_7day_avg, revenue_30day_avg, revenue_ly, "
    "revenue_yoy_growth, daily_performance_status FROM fct_daily_revenue", "fct_daily_revenue")
COMPLETED_ORDER_SUMMARY_SQL = _compose(
    f"SELECT count(*) AS total_orders, count(DISTINCT user_id) AS unique_customers, "
    f"{_r2(_money('order_total'))} AS total_revenue FROM fct_orders WHERE order_status = 'Complete'", "fct_orders")
CUSTOMER_COHORTS_SQL = _compose(f"""
SELECT cohort_month, period_number, customers, revenue, total_orders, cohort_size,
  {_r2('customers * 100.0::DOUBLE / cohort_size')} AS retention_rate, previous_period_customers,
  {_r2('customers * 100.0::DOUBLE / previous_period_customers')} AS period_retention_rate,
  CASE WHEN period_number = 0 THEN 'Initial'
       WHEN period_number = 1 THEN CASE WHEN customers * 100.0::DOUBLE / cohort_size >= 30 THEN 'Strong Month 1'
            WHEN customers * 100.0::DOUBLE / cohort_size >= 20 THEN 'Good Month 1' ELSE 'Weak Month 1' END
       WHEN period_number = 6 THEN CASE WHEN customers * 100.0::DOUBLE / cohort_size >= 15 THEN 'Strong Month 6'
            WHEN customers * 100.0::DOUBLE / cohort_size >= 10 THEN 'Good Month 6' ELSE 'Weak Month 6' END
       WHEN period_number = 12 THEN CASE WHEN customers * 100.0::DOUBLE / cohort_size >= 10 THEN 'Strong Month 12'
            WHEN customers * 100.0::DOUBLE / cohort_size >= 5 THEN 'Good Month 12' ELSE 'Weak Month 12' END
       ELSE 'Standard' END AS cohort_quality
FROM (
  SELECT *, first(customers) OVER (PARTITION BY cohort_month ORDER BY period_number) AS cohort_size,
    lag(customers) OVER (PARTITION BY cohort_month ORDER BY period_number) AS previous_period_customers
  FROM (
    SELECT cohort_month, period_number, count(DISTINCT user_id) AS customers, {_money('order_total')} AS revenue,
      count(*) AS total_orders
    FROM (
      SELECT user_id, order_total, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY user_id)) AS DATE)
          AS cohort_month,
        CAST((year(order_date) * 12 + month(order_date))
          - (year(min(order_date) OVER (PARTITION BY user_id)) * 12 + month(min(order_date) OVER (PARTITION BY user_id)))
          AS BIGINT) AS period_number
      FROM fct_orders WHERE order_status = 'Complete')
    GROUP BY cohort_month, period_number))
ORDER BY cohort_month, period_number""", "fct_orders")
TOP_CUSTOMERS_BY_LIFETIME_VALUE_SQL = _compose("""
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, user_id) AS BIGINT) AS rank, user_id,
  lifetime_value, completed_orders, value_segment
FROM dim_users ORDER BY lifetime_value DESC NULLS LAST, user_id LIMIT 100""", "dim_users")
RFM_QUINTILE_SEGMENTS_SQL = _compose(f"""
SELECT user_id, recency_days, frequency, monetary, recency_score, frequency_score, monetary_score,
  CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_segment,
  CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions'
       WHEN recency_score >= 3 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Loyal Customers'
       WHEN recency_score >= 4 AND frequency_score <= 2 AND monetary_score >= 3 THEN 'Potential Loyalists'
       WHEN recency_score >= 4 AND frequency_score <= 2 AND monetary_score <= 2 THEN 'New Customers'
       WHEN recency_score >= 3 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Promising'
       WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'At Risk'
       WHEN recency_score <= 2 AND frequency_score <= 2 AND monetary_score >= 4 THEN 'Cannot Lose Them'
       ELSE 'Others' END AS rfm_segment_name
FROM (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, user_id) AS BIGINT) AS recency_score,
    CAST(ntile(5) OVER (ORDER BY frequency NULLS FIRST, user_id) AS BIGINT) AS frequency_score,
    CAST(ntile(5) OVER (ORDER BY monetary NULLS FIRST, user_id) AS BIGINT) AS monetary_score
  FROM (
    SELECT user_id, CAST(date_diff('day', CAST(max(order_date) AS DATE), {_TODAY}) AS BIGINT) AS recency_days,
      count(*) AS frequency, {_money('unit_price')} AS monetary
    FROM order_items_enriched GROUP BY user_id))""", "order_items_enriched")
REVENUE_BY_CUSTOMER_REGION_SQL = _compose(f"""
SELECT is_domestic, user_region, {_money('unit_price')} AS revenue, count(DISTINCT order_id) AS orders,
  count(DISTINCT user_id) AS customers, {_money('unit_price')} / nullif(count(*), 0) AS avg_item_price
FROM order_items_enriched WHERE order_complete GROUP BY is_domestic, user_region""", "order_items_enriched")
BRAND_TIER_PERFORMANCE_SQL = _compose(f"""
SELECT brand_tier, price_category, count(*) AS units, {_money('unit_price')} AS revenue,
  {_money('item_gross_profit')} AS gross_profit,
  {_money('item_gross_profit')} * 100 / nullif({_money('unit_price')}, 0) AS margin_pct,
  count(*) FILTER (WHERE is_returned) / count(*) AS return_rate
FROM order_items_enriched WHERE order_complete GROUP BY brand_tier, price_category""", "order_items_enriched")
PRODUCT_RETURN_ANALYSIS_SQL = _compose(f"""
SELECT category_group, department, count(*) AS units, count(*) FILTER (WHERE is_returned) AS returned_units,
  count(*) FILTER (WHERE is_returned) / count(*) AS return_rate, {_money('returned_value')} AS returned_value,
  coalesce({_money('CASE WHEN is_returned THEN item_gross_profit END')}, 0.0) AS returned_profit_impact
FROM order_items_enriched WHERE order_complete GROUP BY category_group, department""", "order_items_enriched")
MONTHLY_REVENUE_BY_CATEGORY_GROUP_SQL = _compose(f"""
SELECT *, revenue / nullif(CAST(sum(CAST(revenue AS DECIMAL(18,6))) OVER (PARTITION BY month) AS DOUBLE), 0)
  AS revenue_share
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category_group, {_money('unit_price')} AS revenue,
    count(*) AS units, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS customers,
    {_money('item_gross_profit')} AS gross_profit
  FROM order_items_enriched WHERE order_status IN ('Complete', 'Shipped', 'Processing')
  GROUP BY 1, 2)""", "order_items_enriched")
CATEGORY_GROWTH_YOY_SQL = _compose(f"""
SELECT a.year, a.category_group, a.revenue, b.revenue AS prev_year_revenue,
  (a.revenue - b.revenue) / nullif(b.revenue, 0) AS yoy_growth
FROM (SELECT CAST(year(order_date) AS BIGINT) AS year, category_group, {_money('unit_price')} AS revenue
      FROM order_items_enriched WHERE order_complete GROUP BY 1, 2) a
LEFT JOIN (SELECT CAST(year(order_date) AS BIGINT) AS year, category_group, {_money('unit_price')} AS revenue
      FROM order_items_enriched WHERE order_complete GROUP BY 1, 2) b
  ON b.year = a.year - 1 AND b.category_group IS NOT DISTINCT FROM a.category_group""", "order_items_enriched")
CUSTOMER_VALUE_BY_CHANNEL_SQL = _compose(f"""
SELECT acquisition_channel, value_segment, count(*) AS customers,
  count(*) FILTER (WHERE completed_orders > 0) AS buyers, {_mean_money('lifetime_value')} AS avg_lifetime_value,
  {_money('lifetime_value')} AS total_lifetime_value
FROM dim_users GROUP BY 1, 2""", "dim_users")
REPURCHASE_INTERVAL_PROFILE_SQL = _compose(f"""
SELECT CASE WHEN days_since_previous_order <= 30 THEN 'Quick Repeat'
            WHEN days_since_previous_order <= 90 THEN 'Regular Repeat'
            WHEN days_since_previous_order <= 180 THEN 'Slow Repeat' ELSE 'Long Gap' END AS repurchase_timing,
  count(*) AS orders, count(DISTINCT user_id) AS customers, avg(days_since_previous_order) AS avg_days,
  {_mean_money('order_total')} AS avg_order_total
FROM fct_orders WHERE customer_order_number > 1 GROUP BY 1""", "fct_orders")
ORDER_WEEKDAY_HOUR_PROFILE_SQL = _compose(f"""
SELECT CAST(dayofweek(order_date) + 1 AS BIGINT) AS day_of_week, CAST(hour(order_date) AS BIGINT) AS hour,
  count(*) AS orders, {_money('order_total')} AS revenue, {_mean_money('order_total')} AS avg_order_total,
  count(*) FILTER (WHERE order_status = 'Complete') AS completed_orders
FROM fct_orders GROUP BY 1, 2""", "fct_orders")
SEGMENT_AT_ORDER_TRANSITIONS_SQL = _compose("""
SELECT from_segment, to_segment, count(*) AS transitions, count(DISTINCT user_id) AS customers
FROM (SELECT user_id, CASE WHEN customer_order_number = 1 THEN 'First'
        ELSE lag(customer_segment_at_order) OVER (PARTITION BY user_id ORDER BY customer_order_number) END
        AS from_segment, customer_segment_at_order AS to_segment FROM fct_orders)
GROUP BY 1, 2""", "fct_orders")
DELIVERY_PERFORMANCE_BY_REGION_SQL = _compose("""
SELECT u.region, count(*) AS orders, avg(o.delivery_days) AS avg_delivery_days,
  quantile_cont(o.delivery_days, 0.5) AS median_delivery_days,
  count(*) FILTER (WHERE o.delivery_days <= 3) / count(*) AS fast_share,
  count(*) FILTER (WHERE o.delivery_days > 7) / count(*) AS slow_share
FROM stage_orders o JOIN stage_users u ON u.user_id = o.user_id
WHERE o.delivery_days IS NOT NULL GROUP BY u.region""", "stage_orders", "stage_users")
SESSION_SUMMARY_SQL = _compose("""
SELECT session_id, min(user_id) AS user_id, count(*) AS events, min(event_timestamp) AS first_event_at,
  max(event_timestamp) AS last_event_at,
  CAST(trunc((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0) AS BIGINT)
    AS duration_seconds,
  count(*) FILTER (WHERE event_category = 'Product View') AS product_views,
  count(*) FILTER (WHERE event_category = 'Add to Cart') AS cart_adds,
  count(*) FILTER (WHERE event_category = 'Purchase') AS purchases,
  count(*) FILTER (WHERE event_category = 'Purchase') > 0 AS converted,
  arg_min(event_category, (sequence_number IS NULL, sequence_number, event_id)) AS landing_category
FROM (SELECT DISTINCT ON (event_id) * FROM stage_events WHERE session_id IS NOT NULL)
GROUP BY session_id""", "stage_events")
EVENT_FUNNEL_DAILY_SQL = _compose("""
SELECT event_date, count(*) AS sessions, count(*) FILTER (WHERE v) AS viewing_sessions,
  count(*) FILTER (WHERE c) AS cart_sessions, count(*) FILTER (WHERE p) AS purchase_sessions,
  count(*) FILTER (WHERE c) / nullif(count(*) FILTER (WHERE v), 0) AS cart_rate,
  count(*) FILTER (WHERE p) / nullif(count(*) FILTER (WHERE c), 0) AS purchase_rate
FROM (SELECT CAST(event_timestamp AS DATE) AS event_date, session_id,
        bool_or(event_category = 'Product View') AS v, bool_or(event_category = 'Add to Cart') AS c,
        bool_or(event_category = 'Purchase') AS p
      FROM stage_events WHERE session_id IS NOT NULL GROUP BY 1, 2)
GROUP BY event_date""", "stage_events")
RANGE_VIOLATIONS_SQL = _compose("""
SELECT 'stage_users' AS table_name, user_id AS row_id, 'age' AS column_name, CAST(age AS DOUBLE) AS value
FROM stage_users WHERE NOT (age BETWEEN 13 AND 120)
UNION ALL
SELECT 'stage_order_items', order_item_id, 'sale_price', sale_price
FROM stage_order_items WHERE NOT (sale_price BETWEEN 0 AND 10000)""", "stage_users", "stage_order_items")
NOT_NULL_VIOLATIONS_SQL = """
SELECT 'shop_users' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM shop_users
UNION ALL SELECT 'shop_users', 'email', count(*) FILTER (WHERE email IS NULL) FROM shop_users
UNION ALL SELECT 'shop_users', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM shop_users
UNION ALL SELECT 'shop_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_order_items', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_order_items
UNION ALL SELECT 'shop_order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_order_items
UNION ALL SELECT 'shop_products', 'id', count(*) FILTER (WHERE id IS NULL) FROM shop_products"""
UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'shop_users' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences
FROM shop_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_users', 'email', email, count(*) FROM shop_users WHERE email IS NOT NULL
  GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM shop_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'shop_order_items', 'id', CAST(id AS VARCHAR), count(*) FROM shop_order_items
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_products', 'id', CAST(id AS VARCHAR), count(*) FROM shop_products
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""
ORPHAN_KEY_VIOLATIONS_SQL = """
SELECT 'shop_orders.user_id' AS relation, order_id AS row_id, user_id AS orphan_key FROM shop_orders c
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users p WHERE p.id = c.user_id)
UNION ALL SELECT 'shop_order_items.order_id', id, order_id FROM shop_order_items c
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'shop_order_items.product_id', id, product_id FROM shop_order_items c
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = c.product_id)
UNION ALL SELECT 'shop_order_items.user_id', id, user_id FROM shop_order_items c
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users p WHERE p.id = c.user_id)"""
DATA_QUALITY_ISSUE_COUNTS_SQL = """
SELECT 'age_outliers' AS issue, count(*) FILTER (WHERE age < 13 OR age > 120) AS affected_records FROM shop_users
UNION ALL
SELECT 'duplicate_emails', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM shop_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL
SELECT 'referential_gaps', count(*) FROM shop_order_items i
WHERE (i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id))
   OR (i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = i.product_id))
   OR (i.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = i.user_id))"""
SOURCE_FRESHNESS_SQL = f"""
SELECT table_name, newest_at, {_hours('newest_at', _AS_OF)} AS age_hours,
  CASE WHEN newest_at IS NULL THEN 'error' WHEN {_hours('newest_at', _AS_OF)} > 168 THEN 'error'
       WHEN {_hours('newest_at', _AS_OF)} > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT 'shop_users' AS table_name, max(created_at AT TIME ZONE 'UTC') AS newest_at FROM shop_users
  UNION ALL SELECT 'shop_orders', max(created_at AT TIME ZONE 'UTC') FROM shop_orders
  UNION ALL SELECT 'shop_order_items', max(created_at AT TIME ZONE 'UTC') FROM shop_order_items
  UNION ALL SELECT 'web_events', max(created_at AT TIME ZONE 'UTC') FROM web_events)"""
REVENUE_RECONCILIATION_SQL = _compose(f"""
SELECT source_revenue, model_revenue, abs(source_revenue - model_revenue) / nullif(source_revenue, 0) AS variance_pct
FROM (
  SELECT (SELECT {_money('i.sale_price')} FROM shop_order_items i
          WHERE i.order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Complete')) AS source_revenue,
         (SELECT {_money('order_total')} FROM fct_orders WHERE order_status = 'Complete') AS model_revenue)
WHERE CASE WHEN source_revenue IS NULL OR source_revenue = 0 THEN source_revenue IS DISTINCT FROM model_revenue
           ELSE abs(source_revenue - model_revenue) / source_revenue > 0.01 END""", "fct_orders")
DEDUPE_USERS_BY_EMAIL_SQL = """
SELECT id, email, created_at AT TIME ZONE 'UTC' AS created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC NULLS LAST, id) AS rn
  FROM shop_users WHERE email IS NOT NULL) WHERE rn = 1
UNION ALL SELECT id, email, created_at AT TIME ZONE 'UTC' FROM shop_users WHERE email IS NULL"""
QUARANTINE_ORPHAN_ORDER_ITEMS_SQL = """
SELECT i.id, i.order_id, NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) AS is_orphan
FROM shop_order_items i"""
LATEST_ORDERS_DEV_SAMPLE_SQL = _compose(
    "SELECT order_id, order_date FROM stage_orders ORDER BY order_date DESC, order_id LIMIT 50000", "stage_orders")
SEGMENT_RULES_SQL = "SELECT segment_id, segment_name, min_orders, CAST(min_value AS DECIMAL(38,9)) AS min_value " \
                    "FROM segment_rules"
CATEGORY_TREE_SQL = "SELECT category_id, category_name, nullif(parent_category, '') AS parent_category " \
                    "FROM category_tree"
COLUMN_HEALTH_METRICS_SQL = """
SELECT bucket_start, table_name, column_name, metric_name, metric_value FROM (
  SELECT date_trunc('day', created_at AT TIME ZONE 'UTC') AS bucket_start, 'shop_orders' AS table_name,
    count(*)::DOUBLE AS row_count, count(*) FILTER (WHERE num_of_item IS NULL)::DOUBLE AS null_count,
    min(num_of_item)::DOUBLE AS mn, max(num_of_item)::DOUBLE AS mx, avg(num_of_item)::DOUBLE AS mean
  FROM shop_orders GROUP BY 1
  UNION ALL
  SELECT date_trunc('day', created_at AT TIME ZONE 'UTC'), 'shop_order_items', count(*)::DOUBLE,
    count(*) FILTER (WHERE sale_price IS NULL)::DOUBLE, min(sale_price), max(sale_price), avg(sale_price)
  FROM shop_order_items GROUP BY 1) t,
LATERAL (VALUES
  ('*', 'row_count', row_count),
  (CASE WHEN table_name = 'shop_orders' THEN 'num_of_item' ELSE 'sale_price' END, 'null_count', null_count),
  (CASE WHEN table_name = 'shop_orders' THEN 'num_of_item' ELSE 'sale_price' END, 'min', mn),
  (CASE WHEN table_name = 'shop_orders' THEN 'num_of_item' ELSE 'sale_price' END, 'max', mx),
  (CASE WHEN table_name = 'shop_orders' THEN 'num_of_item' ELSE 'sale_price' END, 'mean', mean))
  AS v(column_name, metric_name, metric_value)"""

# Query name -> reference SQL, for the queries SQL can state.
COLUMN_METRICS_BY_DIMENSION_SQL = """
SELECT bucket_start, table_name, column_name, metric_name, dimension, dimension_value, metric_value FROM (
  SELECT date_trunc('day', created_at AT TIME ZONE 'UTC') AS bucket_start, 'shop_orders' AS table_name, 'num_of_item' AS col,
    'status' AS dimension, status AS dimension_value, count(*)::DOUBLE AS n, count(*) - count(num_of_item) AS nulls,
    min(num_of_item)::DOUBLE AS mn, max(num_of_item)::DOUBLE AS mx, avg(num_of_item) AS mean
  FROM shop_orders WHERE created_at IS NOT NULL GROUP BY 1, status
  UNION ALL
  SELECT date_trunc('day', created_at AT TIME ZONE 'UTC'), 'shop_order_items', 'sale_price', 'status', status, count(*),
    count(*) - count(sale_price), min(sale_price), max(sale_price), avg(sale_price)
  FROM shop_order_items WHERE created_at IS NOT NULL GROUP BY 1, status
  UNION ALL
  SELECT date_trunc('day', created_at AT TIME ZONE 'UTC'), 'shop_users', 'age', 'traffic_source', traffic_source, count(*),
    count(*) - count(age), min(age), max(age), avg(age)
  FROM shop_users WHERE created_at IS NOT NULL GROUP BY 1, traffic_source) t,
LATERAL (VALUES ('*', 'row_count', n), (col, 'null_count', nulls::DOUBLE), (col, 'min', mn), (col, 'max', mx), (col, 'mean', mean))
  AS v(column_name, metric_name, metric_value)"""

_OPEN_OR_FULFILLED = "order_status IN ('Complete', 'Shipped', 'Processing')"

ACTIVE_CUSTOMERS_ROLLING_SQL = _compose(f"""
, bought AS (SELECT DISTINCT CAST(order_date AS DATE) AS d, user_id FROM order_rollup WHERE {_OPEN_OR_FULFILLED})
, days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM bought)
SELECT day, count(DISTINCT user_id) FILTER (WHERE d = day) AS buyers_1_day, count(DISTINCT user_id) FILTER (WHERE d > day - 7) AS buyers_7_days,
  count(DISTINCT user_id) FILTER (WHERE d > day - 30) AS buyers_30_days, count(DISTINCT user_id) AS buyers_90_days
FROM days LEFT JOIN bought ON d BETWEEN day - 89 AND day GROUP BY day""".strip(), "order_rollup")

REVENUE_CUBE_SQL = _compose(f"""
SELECT concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(category_group) = 0 THEN 'category_group' END,
    CASE WHEN grouping(user_region) = 0 THEN 'user_region' END, CASE WHEN grouping(acquisition_channel) = 0 THEN 'acquisition_channel' END) AS grouped_by,
  order_month, category_group, user_region, acquisition_channel, count(*) AS units, count(DISTINCT order_id) AS orders,
  count(DISTINCT user_id) AS buyers, {_money('unit_price')} AS revenue, {_money('item_gross_profit')} AS gross_profit
FROM (SELECT l.*, u.acquisition_channel, CAST(date_trunc('month', order_date) AS DATE) AS order_month
      FROM order_items_enriched l LEFT JOIN stage_users u ON u.user_id = l.user_id WHERE order_complete)
GROUP BY CUBE (order_month, category_group, user_region, acquisition_channel)""", "order_items_enriched", "stage_users")

LATE_ARRIVAL_REVENUE_SQL = _compose(f"""
SELECT revenue_date, {_money('total')} AS final_revenue, {_money('CASE WHEN delay <= 0 THEN total ELSE 0 END')} AS revenue_same_day,
  {_money('CASE WHEN delay <= 3 THEN total ELSE 0 END')} AS revenue_3_days, {_money('CASE WHEN delay <= 30 THEN total ELSE 0 END')} AS revenue_30_days,
  count(*) FILTER (WHERE delay > 3) AS late_orders,
  {_money('CASE WHEN delay > 3 THEN total ELSE 0 END')} / nullif({_money('total')}, 0) AS late_share, max(delay) AS longest_delay
FROM (SELECT CAST(f.order_date AS DATE) AS revenue_date, coalesce(f.order_total, 0) AS total,
        CAST(o.loaded_at AT TIME ZONE 'UTC' AS DATE) - CAST(f.order_date AS DATE) AS delay
      FROM order_rollup f JOIN shop_orders o USING (order_id) WHERE f.{_OPEN_OR_FULFILLED})
GROUP BY revenue_date""", "order_rollup")

EXECUTIVE_DASHBOARD_SQL = _compose(f"""
, months AS (
  SELECT CAST(date_trunc('month', revenue_date) AS DATE) AS metric_month, {_money('total_revenue')} AS monthly_revenue,
    CAST(sum(total_orders) AS BIGINT) AS monthly_orders, CAST(sum(new_customers) AS BIGINT) AS monthly_new_customers,
    CAST(sum(unique_customers) AS BIGINT) AS monthly_active_customers, avg(avg_order_value) AS monthly_avg_order_value
  FROM fct_daily_revenue GROUP BY 1)
, compared AS (
  SELECT *, lag(monthly_revenue) OVER (ORDER BY metric_month) AS prev_month_revenue,
    lag(monthly_revenue, 12) OVER (ORDER BY metric_month) AS same_month_ly_revenue
  FROM months)
SELECT *, {_r2('(monthly_revenue - prev_month_revenue) / nullif(prev_month_revenue, 0) * 100')} AS revenue_growth_mom,
  {_r2('(monthly_revenue - same_month_ly_revenue) / nullif(same_month_ly_revenue, 0) * 100')} AS revenue_growth_yoy,
  {_r2('monthly_revenue / nullif(monthly_new_customers, 0)')} AS revenue_per_new_customer,
  CASE WHEN today THEN (SELECT count(*) FROM dim_users) END AS total_customers,
  CASE WHEN today THEN (SELECT count(*) FROM dim_users WHERE value_segment = 'VIP') END AS vip_customers,
  CASE WHEN today THEN (SELECT count(*) FROM dim_products) END AS total_products,
  CASE WHEN today THEN (SELECT count(*) FROM dim_products WHERE inventory_status = 'Hot') END AS hot_products
FROM (SELECT *, metric_month = date_trunc('month', {_TODAY}) AS today FROM compared)
ORDER BY metric_month DESC""".strip(), "fct_daily_revenue", "dim_users", "dim_products")

PRODUCT_PERFORMANCE_SQL = _compose(f"""
SELECT *, {_r2('total_revenue * 100 / category_total_revenue')} AS category_revenue_share,
  CASE WHEN revenue_rank_in_category <= 3 THEN 'Top 3 in Category' WHEN revenue_rank_in_category <= 10 THEN 'Top 10 in Category'
       WHEN revenue_rank_in_category <= products_in_category * 0.2::DOUBLE THEN 'Top 20% in Category' ELSE 'Bottom 80% in Category' END
    AS category_performance_tier,
  CASE WHEN overall_revenue_rank <= 100 THEN 'Top 100 Overall' WHEN overall_revenue_rank <= 500 THEN 'Top 500 Overall'
       ELSE 'Long Tail' END AS overall_performance_tier,
  return_rate > 0.1 AS high_return_flag, coalesce(margin_percentage < 20, false) AS low_margin_flag, revenue_90d = 0 AND total_revenue > 1000 AS discontinued_flag
FROM (
  SELECT *, row_number() OVER (PARTITION BY category_group ORDER BY total_revenue DESC, product_id) AS revenue_rank_in_category,
    row_number() OVER (ORDER BY total_revenue DESC, product_id) AS overall_revenue_rank,
    {_money('total_revenue').replace(' AS DOUBLE)', '')} OVER (PARTITION BY category_group) AS DOUBLE) AS category_total_revenue,
    count(*) OVER (PARTITION BY category_group) AS products_in_category
  FROM dim_products WHERE total_revenue > 0)
ORDER BY total_revenue DESC, product_id""", "dim_products")

RFM_VALUE_SUMMARY_SQL = _compose(f"""
SELECT segment, count(*) AS customer_count, {_r2(_mean_money('lifetime_value'))} AS avg_ltv, round(avg(total_orders) * 10) / 10 AS avg_orders
FROM (
  SELECT *, CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'VIP' WHEN r >= 3 AND f >= 3 THEN 'Loyal' WHEN r >= 3 THEN 'Regular'
    WHEN r >= 2 THEN 'At Risk' ELSE 'Churned' END AS segment
  FROM (SELECT *, ntile(5) OVER (ORDER BY days_since_last_order DESC, user_id) AS r, ntile(5) OVER (ORDER BY total_orders, user_id) AS f,
          ntile(5) OVER (ORDER BY lifetime_value, user_id) AS m FROM dim_users))
GROUP BY segment""", "dim_users")

COHORT_RETENTION_BY_CHANNEL_SQL = _compose(f"""
, bought AS (
  SELECT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
    CAST(date_trunc('month', min(order_date) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
  FROM order_rollup WHERE order_status = 'Complete')
, cells AS (
  SELECT u.acquisition_channel, cohort_month, date_diff('month', cohort_month, month) AS period_number, count(DISTINCT b.user_id) AS customers
  FROM bought b LEFT JOIN stage_users u ON u.user_id = b.user_id GROUP BY ALL)
SELECT *, {_r2('customers * 100.0::DOUBLE / cohort_size')} AS retention_rate
FROM (SELECT *, max(customers) FILTER (WHERE period_number = 0) OVER (PARTITION BY acquisition_channel, cohort_month) AS cohort_size
      FROM cells)""".strip(), "order_rollup", "stage_users")

PRODUCT_PERCENTILE_TIERS_SQL = _compose(f"""
, sold AS (
  SELECT p.category, p.margin_percentage / 100 AS margin, l.revenue
  FROM dim_products p JOIN (SELECT product_id, {_money('unit_price')} AS revenue FROM order_items_enriched WHERE NOT is_returned GROUP BY 1) l
    ON l.product_id = p.product_id)
, cuts AS (SELECT quantile_cont(revenue, 0.3) AS p30, quantile_cont(revenue, 0.7) AS p70, quantile_cont(revenue, 0.9) AS p90 FROM sold)
SELECT category, CASE WHEN revenue >= p90 AND margin >= 0.3 THEN 'Star' WHEN revenue >= p70 THEN 'High Performer'
    WHEN revenue >= p30 THEN 'Good' ELSE 'Average' END AS performance_tier,
  count(*) AS product_count, round({_money('revenue')}) AS category_revenue, round(avg(margin * 100) * 10) / 10 AS avg_margin_pct
FROM sold, cuts GROUP BY 1, 2""".strip(), "dim_products", "order_items_enriched")

METRIC_ANOMALY_SCORES_SQL = f"""
SELECT *, coalesce(abs(anomaly_score) > 3, false) AS is_anomaly
FROM (
  SELECT *, (metric_value - training_avg) / nullif(training_stddev, 0) AS anomaly_score
  FROM (
    SELECT *, avg(metric_value) OVER w AS training_avg, stddev_samp(metric_value) OVER w AS training_stddev,
      count(metric_value) OVER w AS training_set_size
    FROM ({COLUMN_HEALTH_METRICS_SQL})
    WINDOW w AS (PARTITION BY table_name, column_name, metric_name ORDER BY bucket_start ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)))"""

ANOMALY_SENSITIVITY_SQL = """
SELECT table_name, column_name, metric_name, bucket_start, anomaly_score, {tests}
FROM ({scores}) QUALIFY row_number() OVER (PARTITION BY table_name, column_name, metric_name ORDER BY bucket_start DESC) = 1""".format(
    scores=METRIC_ANOMALY_SCORES_SQL,
    tests=", ".join(f"coalesce(abs(anomaly_score) > {t}, false) AS exceeds_{t.replace('.', '_')}" for t in ("1.5", "2.0", "2.5", "3.0", "3.5", "4.0", "4.5")))

REFERENCE_SQL = {
    "executive_dashboard": EXECUTIVE_DASHBOARD_SQL,
    "product_performance_report": PRODUCT_PERFORMANCE_SQL,
    "rfm_value_summary": RFM_VALUE_SUMMARY_SQL,
    "cohort_retention_by_channel": COHORT_RETENTION_BY_CHANNEL_SQL,
    "product_percentile_tiers": PRODUCT_PERCENTILE_TIERS_SQL,
    "metric_anomaly_scores": METRIC_ANOMALY_SCORES_SQL,
    "anomaly_sensitivity_latest": ANOMALY_SENSITIVITY_SQL,
    "column_metrics_by_dimension": COLUMN_METRICS_BY_DIMENSION_SQL,
    "active_customers_rolling": ACTIVE_CUSTOMERS_ROLLING_SQL,
    "revenue_cube": REVENUE_CUBE_SQL,
    "late_arrival_revenue": LATE_ARRIVAL_REVENUE_SQL,
    "stage_users": STAGED_USERS_SQL,
    "stage_orders": STAGED_ORDERS_SQL,
    "stage_order_items": STAGED_ORDER_ITEMS_SQL,
    "stage_products": STAGED_PRODUCTS_SQL,
    "stage_events": STAGED_EVENTS_SQL,
    "order_items_enriched": ENRICHED_ORDER_ITEMS_SQL,
    "order_item_bridge": ORDER_ITEM_BRIDGE_SQL,
    "user_order_history": USER_ORDER_HISTORY_SQL,
    "product_metrics": PRODUCT_METRICS_SQL,
    "dim_users": CUSTOMER_DIMENSION_SQL,
    "dim_products": PRODUCT_DIMENSION_SQL,
    "fct_orders": ORDER_FACT_SQL,
    "fct_daily_revenue": DAILY_REVENUE_FACT_SQL,
    "completed_order_summary": COMPLETED_ORDER_SUMMARY_SQL,
    "customer_cohorts_report": CUSTOMER_COHORTS_SQL,
    "top_customers_by_lifetime_value": TOP_CUSTOMERS_BY_LIFETIME_VALUE_SQL,
    "rfm_quintile_segments": RFM_QUINTILE_SEGMENTS_SQL,
    "revenue_by_customer_region": REVENUE_BY_CUSTOMER_REGION_SQL,
    "brand_tier_performance": BRAND_TIER_PERFORMANCE_SQL,
    "product_return_analysis": PRODUCT_RETURN_ANALYSIS_SQL,
    "monthly_revenue_by_category_group": MONTHLY_REVENUE_BY_CATEGORY_GROUP_SQL,
    "category_growth_yoy": CATEGORY_GROWTH_YOY_SQL,
    "customer_value_by_channel": CUSTOMER_VALUE_BY_CHANNEL_SQL,
    "repurchase_interval_profile": REPURCHASE_INTERVAL_PROFILE_SQL,
    "order_weekday_hour_profile": ORDER_WEEKDAY_HOUR_PROFILE_SQL,
    "segment_at_order_transitions": SEGMENT_AT_ORDER_TRANSITIONS_SQL,
    "delivery_performance_by_region": DELIVERY_PERFORMANCE_BY_REGION_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "event_funnel_daily": EVENT_FUNNEL_DAILY_SQL,
    "range_violations": RANGE_VIOLATIONS_SQL,
    "not_null_violations": NOT_NULL_VIOLATIONS_SQL,
    "unique_key_violations": UNIQUE_KEY_VIOLATIONS_SQL,
    "orphan_key_violations": ORPHAN_KEY_VIOLATIONS_SQL,
    "data_quality_issue_counts": DATA_QUALITY_ISSUE_COUNTS_SQL,
    "source_freshness_check": SOURCE_FRESHNESS_SQL,
    "revenue_reconciliation_check": REVENUE_RECONCILIATION_SQL,
    "dedupe_users_by_email": DEDUPE_USERS_BY_EMAIL_SQL,
    "quarantine_orphan_order_items": QUARANTINE_ORPHAN_ORDER_ITEMS_SQL,
    "latest_orders_dev_sample": LATEST_ORDERS_DEV_SAMPLE_SQL,
    "load_segment_rules": SEGMENT_RULES_SQL,
    "load_category_tree": CATEGORY_TREE_SQL,
    "column_health_metrics": COLUMN_HEALTH_METRICS_SQL,
}
