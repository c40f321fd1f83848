"""Type-2 history, keyed upserts and schema sync, including their idempotency laws."""

import os

from pyspark.sql import functions as F

from shoplens.operators import history, maintenance
from shoplens.plans.storage import upsert_partitions, write_table
from tests.rows import product, table, ts


def _snap(spark, rows):
    return history.catalogue_rows(table(spark, "shop_products", rows))


def test_scd2_changes_removals_and_idempotency(spark):
    t1, t2 = ts(2024, 3, 31), ts(2024, 6, 30)
    first = [product(1, retail=10.0), product(2), product(3), product(4, brand=None)]
    second = [product(1, retail=12.0), product(2, sku="NEW"), product(4, brand="Acme"), product(5)]
    h = history.scd2_snapshot(spark.createDataFrame([], history.SNAPSHOT_SCHEMA), _snap(spark, first), t1)
    h = history.scd2_snapshot(h, _snap(spark, second), t2)
    rows = sorted((r.product_id, r.valid_from, r.valid_to) for r in h.collect())
    assert rows == [
        (1, t1.replace(tzinfo=None), t2.replace(tzinfo=None)), (1, t2.replace(tzinfo=None), None),
        (2, t1.replace(tzinfo=None), None),
        (3, t1.replace(tzinfo=None), t2.replace(tzinfo=None)),
        (4, t1.replace(tzinfo=None), t2.replace(tzinfo=None)), (4, t2.replace(tzinfo=None), None),
        (5, t2.replace(tzinfo=None), None),
    ]
    again = history.scd2_snapshot(h, _snap(spark, second), t2)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, h.collect()))
    assert h.where(F.col("valid_to").isNull()).groupBy("product_id").count().where("count > 1").count() == 0


def test_price_change_log_spans_gaps(spark):
    t1, t2, t3 = ts(2024, 1, 1), ts(2024, 2, 1), ts(2024, 3, 1)
    h = spark.createDataFrame([], history.SNAPSHOT_SCHEMA)
    h = history.scd2_snapshot(h, _snap(spark, [product(1, retail=10.0)]), t1)
    h = history.scd2_snapshot(h, _snap(spark, []), t2)
    h = history.scd2_snapshot(h, _snap(spark, [product(1, retail=15.0)]), t3)
    log = history.price_change_log(h).collect()
    assert [(r.old_price, r.new_price, r.change_pct) for r in log] == [(10.0, 15.0, 0.5)]


def test_partition_upsert_is_idempotent_and_keeps_other_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], "k bigint, v string, p int")
    write_table(base, path, "p")
    batch = spark.createDataFrame([(2, "B", 1), (4, "d", 3)], "k bigint, v string, p int")
    for i in range(2):
        out = upsert_partitions(spark, path, batch, "k", "p", os.path.join(scratch, f"stage{i}"))
        assert sorted((r.k, r.v, r.p) for r in out.collect()) == [(1, "a", 1), (2, "B", 1), (3, "c", 2), (4, "d", 3)]


def test_upsert_moves_a_key_between_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(spark.createDataFrame([(1, "a", 1)], "k bigint, v string, p int"), path, "p")
    moved = spark.createDataFrame([(1, "a", 2)], "k bigint, v string, p int")
    out = upsert_partitions(spark, path, moved, "k", "p", os.path.join(scratch, "stage"))
    assert [(r.k, r.p) for r in out.collect()] == [(1, 2)]


def test_schema_sync_adds_drops_and_casts(spark):
    target = spark.createDataFrame([(1, 5, "v1")], "order_id bigint, order_total int, legacy_note string")
    batch = spark.createDataFrame([(2, 7.5, "Large")], "order_id bigint, order_total double, order_size_category string")
    out = maintenance.keyed_upsert(maintenance.schema_sync(target, batch), batch, "order_id")
    assert out.columns == ["order_id", "order_total", "order_size_category"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 5.0, None), (2, 7.5, "Large")]
