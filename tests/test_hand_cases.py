"""Hand-computed cases for boundaries, NULL paths and the deliberate quirks of the models."""

from shoplens.config import RunConfig
from shoplens.operators import reports, revenue, staging
from shoplens.plans.models import ShopModels
from tests.rows import item, order, product, table, ts, user


def test_window_end_is_midnight_of_last_day(spark):
    raw = table(spark, "shop_orders", [order(1, 1, ts(2024, 12, 31)), order(2, 1, ts(2024, 12, 31, 0, 0, 1)),
                                       order(3, 1, None)])
    kept = [r.order_id for r in staging.stage_orders(raw).collect()]
    assert kept == [1]


def test_user_names_ages_and_email(spark):
    raw = table(spark, "shop_users", [
        user(1, first_name=None, last_name=None, age=12),
        user(2, age=17, email="a@b"),
        user(3, age=None, email=""),
        user(4, email=None, traffic_source=" search"),
    ])
    rows = {r.user_id: r for r in staging.stage_users(raw).collect()}
    assert rows[1].full_name == " " and rows[1].has_missing_name
    assert [rows[i].age_group for i in (1, 2, 3)] == ["18-24", "18-24", "65+"]
    assert rows[1].has_invalid_age and not rows[2].has_invalid_age and not rows[3].has_invalid_age
    assert rows[2].has_invalid_email and rows[3].has_invalid_email and rows[4].has_invalid_email
    assert rows[4].acquisition_channel == "Other"  # padding counts


def test_elapsed_hours_and_days_truncate(spark):
    raw = table(spark, "shop_orders", [order(1, 1, ts(2024, 1, 1, 23), shipped_at=ts(2024, 1, 2, 1),
                                             delivered_at=ts(2024, 1, 2, 1)),
                                       order(2, 1, ts(2024, 1, 3), shipped_at=ts(2024, 1, 1, 1))])
    rows = {r.order_id: r for r in staging.stage_orders(raw).collect()}
    assert rows[1].hours_to_ship == 2 and rows[1].delivery_days == 0
    assert rows[2].hours_to_ship == -47  # shipped before created: kept negative


def test_product_margins_and_taxonomy(spark):
    raw = table(spark, "shop_products", [
        product(1, cost=50.0, retail=100.0),
        product(2, category="Sport Shoes", brand="nike", name=" \t"),
        product(3, cost=None, retail=None, category=None, brand=None, name=None),
    ])
    rows = {r.product_id: r for r in staging.stage_products(raw).collect()}
    assert (rows[1].margin_percentage, rows[1].margin_tier, rows[1].price_category) == (50.0, "Standard", "Premium")
    assert rows[2].category_group == "Footwear" and rows[2].brand_tier == "Standard" and rows[2].has_missing_name
    r3 = rows[3]
    assert r3.margin_percentage == 0.0 and r3.category_group == "Other" and not r3.has_invalid_cost


def _models(spark, users, orders_, items, products_):
    raw = {
        "shop_users": table(spark, "shop_users", users),
        "shop_orders": table(spark, "shop_orders", orders_),
        "shop_order_items": table(spark, "shop_order_items", items),
        "shop_products": table(spark, "shop_products", products_),
    }
    return ShopModels(spark, "unused", RunConfig(), raw=raw)


def test_price_filter_keeps_null_and_extreme_prices(spark):
    d = ts(2024, 6, 1)
    m = _models(spark, [user(1)], [order(10, 1, d)],
                [item(1, 10, 1, 7, 0.0, d), item(2, 10, 1, 7, None, d), item(3, 10, 1, 7, 20000.0, d)],
                [product(7)])
    assert sorted(r.order_item_id for r in m.order_items_enriched.collect()) == [2, 3]


def test_customer_orders_are_lines_and_preferred_brand(spark):
    d = ts(2024, 12, 1)
    lines = [item(i, 10, 1, 7 if i < 4 else 8, 10.0, d) for i in range(1, 6)]
    m = _models(spark, [user(1), user(2)], [order(10, 1, d, num_of_item=5)], lines,
                [product(7, brand="Zed"), product(8, brand="Acme")])
    h = m.user_order_history.collect()[0]
    assert (h.total_orders, h.avg_order_value, h.preferred_brand) == (5, 10.0, "Acme")
    dims = {r.user_id: r for r in m.dim_users.collect()}
    assert (dims[1].value_segment, dims[1].frequency_segment) == ("Loyal", "High Frequency")
    non_buyer = dims[2]
    assert non_buyer.days_since_last_order == 999999
    assert (non_buyer.value_segment, non_buyer.activity_segment, non_buyer.frequency_segment) == (
        "Prospect", "Prospect", "One-time")
    assert (non_buyer.recency_score, non_buyer.frequency_score, non_buyer.monetary_score) == (1, 1, 1)


def test_null_brand_makes_preferred_brand_null(spark):
    d = ts(2024, 12, 1)
    m = _models(spark, [user(1)], [order(10, 1, d, num_of_item=2)],
                [item(1, 10, 1, 7, 10.0, d), item(2, 10, 1, 8, 10.0, d)],
                [product(7, brand="Acme"), product(8, brand=None)])
    assert m.user_order_history.collect()[0].preferred_brand is None


def test_order_stddev_segment_and_trend(spark):
    d1, d2 = ts(2024, 3, 1), ts(2024, 3, 5)
    m = _models(
        spark, [user(1)],
        [order(10, 1, d1, status="Cancelled", num_of_item=3), order(11, 1, d2, num_of_item=1)],
        [item(1, 10, 1, 7, 400.0, d1), item(2, 10, 1, 7, 300.0, d1), item(3, 10, 1, 7, 300.0, d1),
         item(4, 11, 1, 7, 10.0, d2)],
        [product(7, cost=1.0, retail=500.0)],
    )
    rows = {r.order_id: r for r in m.fct_orders.collect()}
    assert abs(rows[10].price_stddev - 57.735026918962575) < 1e-9
    assert rows[11].price_stddev is None
    assert rows[11].customer_order_number == 2 and rows[11].customer_segment_at_order == "VIP"
    assert rows[11].value_trend == "Decreasing Value"


def test_returning_customers_count_orders(spark):
    day = ts(2024, 3, 5)
    m = _models(spark, [user(1)],
                [order(9, 1, ts(2024, 3, 1)), order(10, 1, day), order(11, 1, ts(2024, 3, 5, 2))],
                [item(1, 9, 1, 7, 10.0, ts(2024, 3, 1)), item(2, 10, 1, 7, 10.0, day),
                 item(3, 11, 1, 7, 10.0, ts(2024, 3, 5, 2))],
                [product(7)])
    daily = {r.revenue_date.day: r for r in revenue.daily_ratios(revenue.daily_rollup(m.fct_orders)).collect()}
    assert daily[5].returning_customer_rate == 2.0 and daily[5].revenue_per_new_customer is None


def test_cohort_periods_and_retention(spark):
    jan, mar = ts(2024, 1, 10), ts(2024, 3, 10)
    m = _models(spark, [user(1), user(2)],
                [order(10, 1, jan), order(11, 2, jan), order(12, 1, mar)],
                [item(1, 10, 1, 7, 10.0, jan), item(2, 11, 2, 7, 10.0, jan), item(3, 12, 1, 7, 10.0, mar)],
                [product(7)])
    rows = [(r.period_number, r.retention_rate, r.previous_period_customers)
            for r in reports.rpt_customer_cohorts(m.fct_orders).collect()]
    assert rows == [(0, 100.0, None), (2, 50.0, 2)]


def test_product_without_sales_defaults(spark):
    m = _models(spark, [user(1)], [], [], [product(7, cost=5.0, retail=10.0)])
    r = m.dim_products.collect()[0]
    assert (r.recent_performance_status, r.inventory_status, r.pricing_position, r.avg_selling_price) == (
        "No Sales", "Dead Stock", "Standard Priced", 10.0)


def test_product_return_rate_is_a_percentage(spark):
    d = ts(2024, 6, 1)
    lines = [item(i, 10, 1, 7, 10.0, d, returned_at=d if i == 1 else None) for i in range(1, 201)]
    m = _models(spark, [user(1)], [order(10, 1, d, num_of_item=200)], lines, [product(7, cost=1.0, retail=10.0)])
    report = reports.rpt_product_performance(m.dim_products).collect()[0]
    assert report.high_return_flag
    assert m.product_metrics.collect()[0].return_rate == 0.5

