"""Different buyers of any period, several rankings in one pass, and orders that arrive as a stream. All rows are made up."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from shoplens.functions import add_rankings
from shoplens.operators import buyers
from shoplens.plans.models import ShopModels
from shoplens.streaming import jobs as streams
from tests.rows import item, order, product, table, ts, user


def test_bitmaps_count_each_buyer_once_per_period(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 32768, 32769, 9 * 10**9, rng.randint(1, 60)]), ts(2024, 1, 1) + timedelta(days=rng.choice([0, 3, rng.randint(0, 120)])),
             rng.choice(["Complete", "Shipped", "Processing", "Cancelled"])) for _ in range(400)]
    by_day = buyers.buyers_by_day(spark.createDataFrame(rows, "user_id long, order_date timestamp, order_status string"))
    bought = {(at.date(), u) for u, at, status in rows if status != "Cancelled"}
    got = {r.day: r for r in buyers.rolling_buyers(by_day).collect()}
    first, last = min(d for d, _ in bought), max(d for d, _ in bought)
    assert set(got) == {first + timedelta(days=i) for i in range((last - first).days + 1)}
    for day, row in got.items():
        for name, length in buyers.PERIODS.items():
            assert row[name] == len({u for d, u in bought if day - timedelta(days=length) < d <= day})
    months = {r.period: r.buyers for r in buyers.distinct_buyers(by_day, F.month("day")).collect()}
    assert months == {m: len({u for d, u in bought if d.month == m}) for m in {d.month for d, _ in bought}}


def test_rankings_equal_sorting(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, 1.0, 2.0, rng.random()]), rng.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, x double, y long")
    got = {r.id: r for r in add_rankings(df, "id", {"best": (None, "x"), "units": ("g", "y")}).collect()}
    last = lambda v: (v is None, -(v or 0))
    for rank, row in enumerate(sorted(rows, key=lambda r: (last(r[2]), r[0])), 1):
        assert got[row[0]].best == rank
    for group in ("a", "b", None):
        for rank, row in enumerate(sorted((r for r in rows if r[1] == group), key=lambda r: (last(r[3]), r[0])), 1):
            assert got[row[0]].units == rank


def test_streamed_orders_equal_a_full_build(spark, scratch):
    """Late orders, a second buyer, and headers that arrive again with another time or buyer."""
    at = lambda day: ts(2024, 1, 1) + timedelta(days=day)
    batches = [
        [(1, 1, at(10)), (2, 1, at(40)), (3, 2, at(11)), (4, 1, at(70))],
        [(5, 1, at(20)), (6, 2, at(90))],
        [(2, 1, at(75)), (3, 1, at(11)), (7, 2, at(12))],
    ]
    raw = {"shop_order_items": [item(i, i, 1, 7, 10.0 * i, at(9)) for i in range(1, 8)], "shop_products": [product(7)], "shop_users": [user(1), user(2)]}
    for name, rows in raw.items():
        table(spark, name, rows).write.parquet(f"{scratch}/{name}.parquet")
    newest = {}
    for n, batch in enumerate(batches):
        rows = [order(i, u, t, loaded_at=at(100 + n)) for i, u, t in batch]
        newest |= {r["order_id"]: r for r in rows}
        table(spark, "shop_orders", rows).coalesce(1).write.mode("append").parquet(f"{scratch}/shop_orders.parquet")
        fct, daily = streams.stream_orders_to_fct(spark, scratch, f"{scratch}/out", maintain_daily=True)
    full = ShopModels(spark, scratch, raw={"shop_orders": table(spark, "shop_orders", list(newest.values()))})
    for got, expected in ((fct, full.fct_orders), (daily, full.fct_daily_revenue)):
        columns = [c for c in expected.columns if c in got.columns]
        assert len(columns) == len(expected.columns)
        assert sorted(map(repr, got.select(*columns).collect())) == sorted(map(repr, expected.collect()))
