"""Predictions on made-up histories whose future is known."""

from datetime import timedelta

from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplens.operators import predictions
from tests.rows import ts

AT = ts(2024, 12, 1)
ORDERS = "order_id long, user_id long, order_status string, order_date timestamp, order_total double"
EVENTS = "event_id long, user_id long, event_timestamp timestamp, event_category string"


def _history(spark):
    """Customers 0-19 buy about every 20 days, 20-39 stopped two years ago; all browse on the day before they buy."""
    rows = [(1000 * u + k, u, "Complete", AT - timedelta(days=20 * k + u % 19 + (0 if u < 20 else 730)), 50.0) for u in range(40) for k in range(30)]
    events = [(order_id, u, at - timedelta(days=1), "Add to Cart") for order_id, u, _, at, _ in rows]
    return spark.createDataFrame(rows, ORDERS), spark.createDataFrame(events, EVENTS)


def test_regular_buyers_are_likelier_to_buy(spark):
    orders, events = _history(spark)
    found = {r.user_id: r.probability for r in predictions.purchase_probability(orders, events, AT, 30).collect()}
    assert len(found) == 40 and min(found[u] for u in range(20)) > 0.8 and max(found[u] for u in range(20, 40)) < 0.2
    assert predictions.purchase_probability(orders.limit(0), events.limit(0), AT, 30).count() == 0


def test_purchase_model_in_a_session_that_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    assert len(predictions.purchase_probability(*_history(spark), AT, 30).collect()) == 40


def test_features_end_at_the_cutoff(spark):
    orders, events = _history(spark)
    before = predictions.customer_features(orders.where(F.col("order_date") < F.lit(AT - timedelta(days=100))), events, AT - timedelta(days=100))
    with_later = predictions.customer_features(orders, events, AT - timedelta(days=100))
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, with_later.collect()))


def test_features_of_several_times_in_one_pass(spark):
    orders, events = _history(spark)
    times = [AT - timedelta(days=30 * k) for k in range(3)]
    rows = predictions.features_at(orders, events, times, 30).collect()
    for k, at in enumerate(times):
        alone = predictions.customer_features(orders, events, at).collect()
        assert sorted(tuple(r)[1:-1] for r in rows if r.period == k) == sorted(map(tuple, alone))
        bought = orders.where((F.col("order_date") >= F.lit(at)) & (F.col("order_date") < F.lit(min(AT, at + timedelta(days=30)))))
        assert {r.user_id for r in rows if r.period == k and r.buys} == {r.user_id for r in bought.collect()}


def test_clusters_part_buyers_from_lapsed_customers(spark):
    found = predictions.behavioural_clusters(predictions.customer_features(*_history(spark), AT), 2).collect()
    groups = {(r.cluster, r.user_id < 20) for r in found}
    assert len(found) == 40 and len(groups) == 2


def test_forecast_beats_the_mean_of_the_past(spark):
    """Sales follow the weekday: ten units on Sundays, two on other days."""
    rows = [("Shoes", AT - timedelta(days=d), True, 10 if (AT - timedelta(days=d)).weekday() == 6 else 2) for d in range(1, 500)]
    sold = spark.createDataFrame(rows, "category string, order_date timestamp, order_complete boolean, quantity long")
    found = predictions.demand_forecast(sold, AT).collect()
    assert len(found) == 28 and min(r.day for r in found) == AT.date()
    error = sum(abs(r.expected_units - (10 if r.day.weekday() == 6 else 2)) for r in found) / 28
    assert error < 0.5  # the overall mean of 3.1 units is off by 2 a day
