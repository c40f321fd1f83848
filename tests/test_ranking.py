"""The distributed ranking equals SQL row_number and ntile, whatever the partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions import add_global_row_number, add_ntile
from shoplens.operators.analytics import exact_percentiles


@pytest.fixture(scope="module")
def tied(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 2.0, 3.0, 5.0]), rnd.choice(["a", "b", None])) for i in range(1, 498)]
    return spark.createDataFrame(rows, "id bigint, v double, g string")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_row_number_and_ntile_match_builtin(spark, tied, parts):
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    ours = add_ntile(add_global_row_number(tied, order, num_partitions=parts), order, 5, "tile", num_partitions=parts)
    w = Window.orderBy(*order)
    ref = tied.select("id", F.row_number().over(w).alias("rn"), F.ntile(5).over(w).alias("nt"))
    got = {r.id: (r.row_number, r.tile) for r in ours.collect()}
    want = {r.id: (r.rn, r.nt) for r in ref.collect()}
    assert got == want


def test_row_number_per_group_matches_builtin(spark, tied):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ours = add_global_row_number(tied, order, out="rn", partition_by=["g"], total_out="n")
    w = Window.partitionBy("g").orderBy(*order)
    ref = tied.select("id", F.row_number().over(w).alias("rn"), F.count("*").over(Window.partitionBy("g")).alias("n"))
    assert {(r.id, r.rn, r.n) for r in ours.collect()} == {(r.id, r.rn, r.n) for r in ref.collect()}


def test_seven_equal_rows_give_tiles_1_1_2_2_3_4_5(spark):
    df = spark.createDataFrame([(i, 1.0) for i in range(1, 8)], "id bigint, v double")
    tiles = add_ntile(df, [F.col("v"), F.col("id")], 5, "t").orderBy("id").collect()
    assert [r.t for r in tiles] == [1, 1, 2, 2, 3, 4, 5]


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([10, 20, 30, 40, 100], 1)], "id bigint, v double")
    cut = exact_percentiles(df, "v", "id", {"p30": 0.3, "p90": 0.9}).collect()[0]
    assert cut.p30 == pytest.approx(22.0) and cut.p90 == pytest.approx(76.0)


def test_order_sequence_splits_a_hot_buyer_and_matches_the_window(spark):
    from datetime import datetime, timedelta

    from shoplens.operators.orders import order_sequence

    rnd = random.Random(3)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(1, 401):
        user = 1 if i % 3 else rnd.randint(2, 20)  # buyer 1 holds two thirds of the orders
        total = None if i % 50 == 0 else float(rnd.randint(1, 400))
        rows.append((i, user, start + timedelta(hours=rnd.randint(0, 300)), total))
    df = spark.createDataFrame(rows, "order_id bigint, user_id bigint, order_date timestamp, order_total double")
    ours = order_sequence(df.repartition(6))
    w = Window.partitionBy("user_id").orderBy("order_date", "order_id")
    ref = df.select(
        "order_id",
        F.row_number().over(w).alias("n"),
        F.sum(F.col("order_total").cast("decimal(18,6)")).over(
            w.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("t"),
        F.lag("order_date").over(w).alias("pd"),
        F.lag("order_total").over(w).alias("pv"),
    )
    got = {r.order_id: (r.customer_order_number, r.customer_running_total, r.previous_order_date,
                        r.previous_order_value) for r in ours.collect()}
    want = {r.order_id: (r.n, r.t, r.pd, r.pv) for r in ref.collect()}
    assert got == want
