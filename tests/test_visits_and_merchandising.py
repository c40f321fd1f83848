"""Hand-computed cases of derived sessions, attribution, baskets, restated profit and volume alerts. All rows are made up."""

import re
from datetime import date, timedelta

from shoplens.config import RunConfig
from shoplens.operators import history, merchandising, monitoring, staging, visits
from shoplens.plans.models import ShopModels
from tests.rows import item, order, product, table, ts, user


def event(i, at, user_id=1, session_id="s1", source="Email", ip="10.0.0.1"):
    return dict(id=i, user_id=user_id, session_id=session_id, created_at=at, loaded_at=at, ip_address=ip,
                traffic_source=source, event_type="product", uri="/p", sequence_number=i)


def test_a_longer_pause_starts_a_session(spark):
    """Across an hour's end 30 minutes are no pause; copies count once; ids that are spread over sessions disagree."""
    raw = table(spark, "web_events", [
        event(1, ts(2024, 5, 1, 9, 50)), event(2, ts(2024, 5, 1, 10, 20)), event(2, ts(2024, 5, 1, 10, 20)),
        event(3, ts(2024, 5, 1, 10, 50, 1)), event(4, ts(2024, 5, 1, 23, 59), session_id="s2"),
        event(5, ts(2024, 5, 2, 0, 1), session_id="s2"), event(6, ts(2024, 5, 1, 9), None, None),
        event(7, ts(2024, 5, 1, 9), None, "s3", ip=None)])
    found = [(r.visitor, r.events, r.given_sessions, r.ids_agree, r.started_at.minute)
             for r in visits.derived_sessions(raw).orderBy("visitor", "started_at").collect()]
    assert found == [("1", 2, 1, False, 50), ("1", 1, 1, False, 50), ("1", 2, 1, True, 59), ("10.0.0.1", 1, 0, False, 0)]


def test_odd_events_in_derived_sessions(spark):
    at = lambda *t: ts(2024, 5, 1, *t)
    raw = table(spark, "web_events", [
        event(1, at(9), session_id="a"), event(1, at(9), session_id="a"), event(2, at(9, 5), session_id=None),
        event(3, at(9, 50), session_id="a"), event(4, None, session_id="a"), event(5, at(9), 2, "b"), event(6, at(9), 3, "b"),
        event(7, at(9), 4, "c"), event(8, at(10, 10), 4, "c"), event(9, at(10, 10), 4, "d"), event(10, at(9), 5, None)])
    found = {(r.visitor, r.started_at.hour, r.started_at.minute): (r.events, r.given_sessions, r.ids_agree)
             for r in visits.derived_sessions(raw).collect()}
    assert found == {
        ("1", 9, 0): (2, 1, False), ("1", 9, 50): (1, 1, False), ("2", 9, 0): (1, 1, False), ("3", 9, 0): (1, 1, False),
        ("4", 9, 0): (1, 1, False), ("4", 10, 10): (2, 2, False), ("5", 9, 0): (1, 0, False)}
    assert visits.derived_sessions(raw.limit(0)).count() == 0


def test_derived_sessions_shuffle_the_events_once(spark):
    found = visits.derived_sessions(table(spark, "web_events", [event(i, ts(2024, 5, 1, 9, i), session_id=f"s{i}") for i in range(9)]))
    found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # by id to drop copies, and by visitor and hour; the number of sessions before an hour may be shuffled by it too
    assert len(re.findall(r"- Exchange hashpartitioning\(id#", final)) == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(visitor#\d+, _hour#", final)) <= 2


def _shop(spark, orders_, items, products_=(product(7), product(8))):
    return ShopModels(spark, "unused", RunConfig(), raw={
        "shop_users": table(spark, "shop_users", [user(1), user(2)]), "shop_orders": table(spark, "shop_orders", orders_),
        "shop_order_items": table(spark, "shop_order_items", items), "shop_products": table(spark, "shop_products", list(products_))})


def test_revenue_is_shared_over_touches(spark):
    d = ts(2024, 6, 1)
    m = _shop(spark, [order(10, 1, d), order(11, 2, d), order(12, 1, d, status="Cancelled")],
              [item(1, 10, 1, 7, 90.0, d), item(2, 11, 2, 7, 20.0, d), item(3, 12, 1, 7, 50.0, d)])
    events = staging.stage_events(table(spark, "web_events", [
        event(1, d - timedelta(hours=720), session_id="a"), event(2, d - timedelta(hours=721), session_id="early"),
        event(3, d - timedelta(days=1), session_id="b", source=None), event(4, d - timedelta(days=2), session_id="c"),
        event(5, d + timedelta(seconds=1), session_id="late")]))
    rows = {r.source: r for r in visits.channel_attribution(m.order_rollup, events).collect()}
    assert {s: (r.touched_orders, r.last_touch_orders, r.last_touch_revenue, round(r.shared_revenue, 6)) for s, r in rows.items()} == {
        "Email": (1, 0, 0.0, 60.0), "Unknown": (1, 1, 90.0, 30.0), "No session": (1, 1, 20.0, 20.0)}
    assert rows["Email"].order_month == date(2024, 6, 1)


def test_baskets_count_products_once(spark):
    d = ts(2024, 6, 1)
    m = _shop(spark, [order(i, 1, d) for i in (1, 2, 3, 4)],
              [item(1, 1, 1, 7, 9.0, d), item(2, 1, 1, 7, 9.0, d), item(3, 1, 1, 8, 9.0, d), item(4, 2, 1, 8, 9.0, d),
               item(5, 3, 1, 7, 9.0, d), item(6, 4, 1, 7, 9.0, d)])
    (row,) = merchandising.products_bought_together(m.order_items_enriched).collect()
    assert (row.product_a, row.product_b, row.orders_together, row.share_of_b) == (7, 8, 1, 0.5)
    assert abs(row.share_of_a - 1 / 3) < 1e-12 and abs(row.lift - 4 / 6) < 1e-12


def test_profit_uses_the_cost_at_the_sale(spark):
    m = _shop(spark, [order(1, 1, ts(2024, 1, 5)), order(2, 1, ts(2024, 1, 20))],
              [item(1, 1, 1, 7, 10.0, ts(2024, 1, 5)), item(2, 2, 1, 7, 10.0, ts(2024, 1, 20))])
    version = lambda cost, start, end: (7, "P7", "Clothing", "Acme", cost, 10.0, "Women", "S7", 1, start, end)
    versions = spark.createDataFrame([version(3.0, ts(2024, 1, 10), ts(2024, 1, 15)), version(5.0, ts(2024, 2, 1), None)], history.SNAPSHOT_SCHEMA)
    (row,) = merchandising.profit_at_historical_cost(m.order_items_enriched, versions).collect()
    assert (row.lines, row.revenue, row.current_profit, row.restated_profit, row.changed_lines) == (2, 20.0, 10.0, 14.0, 2)


def test_silent_days_count_as_zero(spark):
    """Two or three orders a day, then none while another status goes on, then none of either but the last day."""
    rows = [order(100 * d + k, 1, ts(2024, 3, 1 + d)) for d in range(15) for k in range(2 + d % 2)]
    rows += [order(9000 + d, 1, ts(2024, 3, 1 + d), status=None) for d in (10, 16)]
    staged = staging.stage_orders(table(spark, "shop_orders", rows + rows[:3]))
    found = monitoring.dimension_volumes(staged, "stage_orders", "order_id", "order_date", ["order_status"])
    scored = {(r.dimension_value, r.day.day): r for r in monitoring.volume_anomalies(found).collect()}
    assert len(scored) == 17 + 7
    assert scored["Complete", 1].row_count == 2 and scored["Complete", 1].training_avg is None
    assert scored["Complete", 16].row_count == 0 and scored["Complete", 16].is_anomaly
    assert [scored[None, d].row_count for d in range(11, 18)] == [1, 0, 0, 0, 0, 0, 1]
    assert not scored[None, 12].is_anomaly and scored[None, 12].anomaly_score is None
