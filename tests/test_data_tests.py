"""Data tests: filters, limits, counts taken while writing, and what a failed run leaves. All rows are made up."""

import os
from dataclasses import replace

import pytest

from shoplens.operators.quality import DataTest, count_failures
from shoplens.plans import data_tests
from tests import rows
from tests.compare import diff, duck

PARENTS = [(1, "a"), (2, "b"), (2, "b"), (None, "c")]
ROWS = [(1, 1, 5.0, "new"), (2, 2, -1.0, "new"), (3, 9, None, "new"), (3, 9, 50.0, "old"), (3, None, 7.0, "old"), (None, 1, 99.0, None), (None, 8, 1.0, None)]

TESTS = {
    DataTest("lines", "id", "unique"): (7, 1),
    DataTest("lines", "id", "unique", where="state = 'old'"): (2, 1),
    DataTest("lines", "id", "not_null"): (7, 2),
    DataTest("lines", "price", "accepted_range", low=0, high=50): (7, 2),
    DataTest("lines", "price", "accepted_range", low=0, high=50, where="state is not null"): (5, 1),
    DataTest("lines", "parent", "relationships", parent=("parents", "id")): (7, 3),
    DataTest("lines", "parent", "relationships", parent=("parents", "id"), where="state = 'new'"): (3, 1),
    DataTest("lines", "parent", "relationships", parent=("parents", "id"), where="state = 'gone'"): (0, 0),
    DataTest("parents", "id", "unique"): (4, 1),
}


@pytest.fixture()
def tables(spark):
    return {"lines": spark.createDataFrame(ROWS, "id long, parent long, price double, state string"),
            "parents": spark.createDataFrame(PARENTS, "id long, name string")}


def test_failures_are_counted_after_the_filter(tables):
    assert count_failures(tables, list(TESTS)) == list(TESTS.values())
    assert count_failures({}, []) == []


def test_every_table_is_read_once(spark, tables, scratch):
    path = os.path.join(scratch, "lines")
    tables["lines"].write.parquet(path)
    seen = []
    real = type(tables["lines"]).collect

    def collect(df):
        seen.append(df._jdf.queryExecution().optimizedPlan().toString())
        return real(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(tables["lines"]), "collect", collect)
        count_failures({**tables, "lines": spark.read.parquet(path)}, list(TESTS))
    assert len(seen) == 1 and seen[0].count("parquet") == 1


def test_limits_decide_between_warning_and_error():
    test = DataTest("t", "c", "not_null", warn_above=2, error_above=5)
    assert [test.status(n) for n in (0, 2, 3, 5, 6)] == ["pass", "pass", "warn", "warn", "error"]
    assert replace(test, severity="warn").status(10**9) == "warn"


def test_tests_by_row_are_counted_while_a_table_is_written(spark, tables, scratch):
    by_row = [t for t in TESTS if t.by_row]
    for layout in ((), ("state", ("id",))):
        stored, counts = data_tests.write_observed(tables["lines"], os.path.join(scratch, f"t{len(layout)}"), by_row, layout)
        assert counts == [TESTS[t] for t in by_row] and stored.count() == len(ROWS)


def test_a_failed_run_raises_after_storing_report_and_rows(spark, tables, scratch):
    tests = [replace(t, error_above=1) for t in TESTS if t.where is None]
    with pytest.raises(data_tests.DataTestsFailed, match="lines.id not_null"):
        data_tests.run_data_tests(spark, tables, tests, scratch)
    report = {(r.table_name, r.column_name, r.test_kind): r.status for r in spark.read.parquet(os.path.join(scratch, "report")).collect()}
    assert report["lines", "id", "unique"] == "warn" and report["lines", "parent", "relationships"] == "error" and len(report) == len(tests)
    rows = lambda name: sorted(map(tuple, spark.read.parquet(os.path.join(scratch, "failing_rows", name)).select("id", "price").collect()), key=repr)
    assert rows("lines.id.unique") == [(3, 50.0), (3, 7.0), (3, None)]
    assert rows("lines.price.accepted_range") == [(2, -1.0), (None, 99.0)]
    assert rows("lines.parent.relationships") == [(3, 50.0), (3, None), (None, 1.0)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_known_issues_equal_their_sql(spark, data_root, name):
    location = os.path.join(data_root, name)
    with pytest.warns(UserWarning, match="shop_orders.user_id not_null"):
        report = data_tests.data_tests_with_thresholds(spark, location)
    assert not diff(report, duck(location), data_tests.KNOWN_ISSUES_SQL)


def test_the_order_fact_is_tested_from_stored_totals(spark, scratch, monkeypatch):
    """The order sequence reads the totals of each order twice, so they are stored before."""
    d = rows.ts(2024, 6, 1)
    raw = {"shop_users": [rows.user(1)], "shop_orders": [rows.order(1, 1, d)], "shop_products": [rows.product(7)],
           "shop_order_items": [rows.item(1, 1, 1, 7, 9.0, d)]}
    for name, made in raw.items():
        rows.table(spark, name, made).write.parquet(f"{scratch}/{name}.parquet")
    read, write = {}, data_tests.write_observed

    def seen(df, path, *rest):
        read[path.rsplit("/", 1)[-1]] = df.inputFiles()
        return write(df, path, *rest)

    monkeypatch.setattr(data_tests, "write_observed", seen)
    assert data_tests.declared_data_tests(spark, scratch).where("failures > 0").count() == 0
    assert read["fct_orders"] and all("/order_rollup/" in f for f in read["fct_orders"])
