"""The order sequence against a plain window per buyer, with unpriced orders and one very busy buyer."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import maintenance, orders
from shoplens.plans.models import ShopModels
from shoplens.streaming.jobs import latest_headers
from tests.rows import item, order, product, table, ts, user

SCHEMA = "order_id long, user_id long, order_date timestamp, order_total double"
COLUMNS = ["order_id", "customer_order_number", "customer_running_total", "previous_order_date", "previous_order_value"]


def _history():
    rng = random.Random(5)
    rows = [(i, 1, datetime(2022, 1, 1, tzinfo=timezone.utc) + timedelta(hours=rng.randrange(2000)),
             None if rng.random() < 0.5 else float(rng.randrange(1, 100))) for i in range(400)]
    return rows + [(1000, 2, ts(2022, 1, 1), None), (1001, 2, ts(2022, 1, 2), None), (1002, 2, ts(2022, 1, 3), 5.0)]


def _plain(df):
    w = Window.partitionBy("user_id").orderBy("order_date", "order_id")
    return df.select("order_id", F.row_number().over(w), F.sum("order_total").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                     F.lag("order_date").over(w), F.lag("order_total").over(w))


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_sequence_equals_a_window_per_buyer(spark, partitions):
    df = spark.createDataFrame(_history(), SCHEMA).repartition(partitions)
    got = orders.order_sequence(df).select(*COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, _plain(df).collect()))


def test_unpriced_orders_keep_the_stored_total(spark):
    total = F.col("t").cast("double")
    rows = spark.createDataFrame([(1500.0, None), (None, None), (None, 3.0), (1.0, 2.0)], "before double, within double")
    assert [r.t for r in rows.select(orders.running_total(F.col("before"), F.col("within")).alias("t")).select(total.alias("t")).collect()] == [1500.0, None, 3.0, 3.0]
    assert maintenance.running_total is orders.running_total


def test_the_last_version_of_a_header_counts(spark):
    rows = [order(1, 5, ts(2022, 1, 1), status="Processing"), order(1, 5, ts(2022, 1, 1), status="Complete", loaded_at=ts(2022, 1, 9))]
    assert [r.status for r in latest_headers(table(spark, "shop_orders", rows)).collect()] == ["Complete"]


def test_lines_are_not_copied_to_count_different_values(spark):
    """NULL is no value, a repeated one counts once, and each line is shuffled as one row at most."""
    lines = "order_id long, product_id long, category string, brand string"
    rows = spark.createDataFrame([(1, 7, "Jeans", None), (1, 7, "Jeans", None), (1, 8, "Socks", None), (2, None, None, "Acme")], lines)
    counts = rows.groupBy("order_id").agg(*[orders.distinct_in_order(c).alias(c) for c in ("product_id", "category", "brand")])
    assert {tuple(r) for r in counts.collect()} == {(1, 2, 2, 0), (2, 0, 0, 1)}
    assert [t for _, t in counts.dtypes] == ["bigint"] * 4
    d = ts(2024, 6, 1)
    raw = {"shop_users": [user(1)], "shop_orders": [order(1, 1, d)], "shop_products": [product(7)], "shop_order_items": [item(1, 1, 1, 7, 9.0, d)]}
    rollup = ShopModels(spark, "unused", raw={name: table(spark, name, r) for name, r in raw.items()}).order_rollup
    assert [(r.unique_products, r.unique_categories, r.unique_brands) for r in rollup.collect()] == [(1, 1, 1)]
    assert "Expand" not in rollup._jdf.queryExecution().executedPlan().toString()
