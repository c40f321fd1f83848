"""Each query with reference SQL returns exactly what its SQL returns (sf0.01 and the odd tables)."""

import os

import pytest

from shoplens.plans import jobs
from shoplens.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duck

ORDERED = {"customer_cohorts_report", "executive_dashboard", "product_performance_report"}


@pytest.fixture(scope="module")
def cons(data_root):
    return {name: (os.path.join(data_root, name), duck(os.path.join(data_root, name))) for name in ("sf0.01",)}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, cons, name):
    location, con = cons["sf0.01"]
    problems = diff(getattr(jobs, name)(spark, location), con, REFERENCE_SQL[name], ordered=name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("name", ["dim_users", "fct_orders", "fct_daily_revenue", "session_summary",
                                  "rfm_quintile_segments", "dedupe_users_by_email", "executive_dashboard",
                                  "product_performance_report", "column_metrics_by_dimension", "active_customers_rolling"])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    location = os.path.join(data_root, "odd")
    if not os.path.isdir(location):
        pytest.skip("no odd tables next to the scale folders")
    problems = diff(getattr(jobs, name)(spark, location), duck(location), REFERENCE_SQL[name])
    assert not problems, problems


def test_approximate_counts_stay_within_bounds_every_day(spark, data_root):
    """Each day's estimate is within 5% of the exact count, or off by one."""
    from pyspark.sql import functions as F

    from shoplens.plans import jobs
    from shoplens.plans.models import ShopModels

    where = f"{data_root}/sf0.1"
    exact = ShopModels(spark, where).stage_events.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count_distinct("session_id").alias("s"), F.count_distinct("user_id").alias("u"))
    both = jobs.approx_distinct_sessions_daily(spark, where).join(exact, "event_date")
    off = lambda a, b: F.abs(F.col(a) - F.col(b)) > F.greatest(F.lit(1), 0.05 * F.col(b))
    assert both.count() > 1000
    assert both.where(off("approx_sessions", "s") | off("approx_users", "u")).count() == 0
