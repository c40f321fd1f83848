"""Refreshes that stop midway and are run again, key places, and daily rows that keep their files. All rows are made up."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoplens.operators import revenue
from shoplens.plans import journal, refresh, storage
from shoplens.plans.models import ShopModels
from tests.rows import item, order, product, table, ts, user

#: Order id, buyer, time and price.
EARLY = [(1, 1, ts(2024, 1, 5), 10.0), (2, 2, ts(2024, 3, 30), 20.0), (3, 1, ts(2024, 4, 1), 30.0), (4, 2, ts(2024, 4, 2), 40.0)]
LATE = [(5, 1, ts(2024, 3, 31), 5.0), (6, 2, ts(2024, 4, 2, 8), 6.0), (7, 1, ts(2024, 5, 9), 7.0), (8, 1, ts(2024, 2, 1), 8.0)]


def _models(spark, rows):
    raw = {
        "shop_orders": table(spark, "shop_orders", [order(i, u, at) for i, u, at, _ in rows]),
        "shop_order_items": table(spark, "shop_order_items", [item(i, i, u, 7, price, at) for i, u, at, price in rows]),
        "shop_products": table(spark, "shop_products", [product(7)]), "shop_users": table(spark, "shop_users", [user(1), user(2)]),
    }
    return ShopModels(spark, "", raw=raw)


def _rows(df):
    return {r.order_id: (r.customer_order_number, r.customer_running_total, r.previous_order_date) for r in df.collect()}


def _files(path):
    return {os.path.join(root, f) for root, _, files in os.walk(path) for f in files if f.endswith(".parquet") and "/_" not in root[len(path):]}


@pytest.fixture()
def expected(spark):
    """All orders but number 8, which is dated before the lookback."""
    return _rows(_models(spark, [r for r in EARLY + LATE if r[0] != 8]).fct_orders)


def test_refresh_equals_a_full_build_and_keeps_untouched_files(spark, scratch, expected):
    path = os.path.join(scratch, "fct_orders")
    refresh.build_fct_orders_table(spark, path, _models(spark, EARLY))
    before = _files(path)
    for _ in range(2):
        assert _rows(refresh.incremental_orders(spark, path, _models(spark, EARLY + LATE))) == expected
    kept = {f for f in before & _files(path)}
    assert [f for f in kept if "2024-01-01" in f] and not [f for f in kept if "2024-04-01" in f]


def _stop_after(monkeypatch, step):
    """Let the next upsert fail: before anything is published, or when one partition is new and another one is gone."""
    real = storage.partitioned_write

    def write(df, path, partition_col, sort_by=(), mode="overwrite", **kw):
        if mode != "replace_partitions":
            return real(df, path, partition_col, sort_by, mode, **kw)
        if step == "between partitions":
            values = sorted(r[0] for r in df.select(partition_col).distinct().collect())
            assert len(values) > 1
            real(df.where(F.col(partition_col) == values[-1]), path, partition_col, sort_by, mode)
            lost = os.path.join(path, f"{partition_col}={values[0]}")
            for name in os.listdir(lost):
                os.remove(os.path.join(lost, name))
        raise OSError("made up")

    monkeypatch.setattr(storage, "partitioned_write", write)


@pytest.mark.parametrize("step", ["before the first partition", "between partitions"])
def test_a_stopped_refresh_can_be_repeated(spark, scratch, expected, monkeypatch, step):
    path = os.path.join(scratch, "fct_orders")
    refresh.build_fct_orders_table(spark, path, _models(spark, EARLY))
    _stop_after(monkeypatch, step)
    with pytest.raises(OSError):
        refresh.incremental_orders(spark, path, _models(spark, EARLY + LATE))
    monkeypatch.undo()
    assert journal.unfinished(spark, path)["cutoff_micros"] == int(ts(2024, 3, 30).timestamp()) * 10**6
    assert _rows(refresh.incremental_orders(spark, path, _models(spark, EARLY + LATE))) == expected
    assert not journal.unfinished(spark, path)


def test_moved_keys_are_found_without_reading_the_table(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = lambda *r: spark.createDataFrame(list(r), "k bigint, v string, p int")
    storage.write_table(rows((1, "a", 1), (2, "b", 1), (3, "c", 2)), path, "p")
    storage.upsert_partitions(spark, path, rows((1, "A", 3)), "k", "p", os.path.join(scratch, "s1"))
    places = storage.key_places(spark, path, rows((1, "", 9), (3, "", 9)), "k", "p")
    assert sorted((r.k, r.place) for r in places.collect()) == [(1, 1), (1, 3), (3, 2)]
    assert all(storage.KEY_PLACES in f for f in places.inputFiles())
    out = storage.upsert_partitions(spark, path, rows((1, "B", 2), (4, "d", 4)), "k", "p", os.path.join(scratch, "s2"))
    assert sorted((r.k, r.v, r.p) for r in out.collect()) == [(1, "B", 2), (2, "b", 1), (3, "c", 2), (4, "d", 4)]
    assert not [f for f in _files(path) if "p=3" in f and spark.read.parquet(f).count()]


def test_an_entry_cut_off_while_written_does_not_count(spark, scratch):
    journal.note(spark, scratch, cutoff_micros=5)
    with open(os.path.join(scratch, journal.FOLDER, "0000000002.json"), "w") as file:
        file.write('{"cutoff_mi')
    assert journal.unfinished(spark, scratch) == {"cutoff_micros": 5}
    journal.note(spark, scratch, ended=True)
    assert journal.unfinished(spark, scratch) == {}


def test_a_changed_day_reaches_the_rows_that_depend_on_it(spark, scratch):
    days = [(i, 1, ts(2022, 1, 1).replace(month=1 + i // 28 % 12, day=1 + i % 28, year=2022 + i // 336), 10.0 + i % 7) for i in range(420)]
    added = [(900, 2, ts(2022, 2, 3), 500.0), (901, 2, ts(2022, 3, 30), 1.0)]
    fct, daily = os.path.join(scratch, "f"), os.path.join(scratch, "d")
    refresh.build_fct_orders_table(spark, fct, _models(spark, days))
    refresh.build_daily_table(spark, daily, spark.read.parquet(fct))
    before = _files(daily)
    for new, kept_months in ((added[:1], {"2022-01-01", "2022-05-01", "2023-02-01"}), (added[1:], {"2022-01-01", "2022-02-01"})):
        days += new
        refresh.build_fct_orders_table(spark, fct, _models(spark, days))
        full = revenue.fct_daily_revenue(spark.read.parquet(fct))
        got = refresh.refresh_days(spark, daily, spark.read.parquet(fct), [r[2].date() for r in new])
        assert got.count() == full.count() and got.select(*full.columns).exceptAll(full).count() == 0
        kept, before = before & _files(daily), _files(daily)
        assert kept_months <= {f.split("=")[1][:10] for f in kept}
        assert str(date(2022, new[0][2].month, 1)) not in {f.split("=")[1][:10] for f in kept}
