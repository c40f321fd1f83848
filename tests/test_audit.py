"""The quality gate: what is published, what is held, and what a failing run leaves behind. All rows are made up."""

import os

import pytest

from shoplens.operators.quality import DataTest
from shoplens.plans import audit
from tests.rows import item, order, product, table, ts, user

DAY = ts(2024, 6, 1)


def _store(spark, folder, lines):
    rows = {"shop_users": [user(1)], "shop_orders": [order(10, 1, DAY)], "shop_order_items": lines, "shop_products": [product(7)],
            "web_events": [], "segment_rules": [], "category_tree": []}
    for name, content in rows.items():
        table(spark, name, content).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_errors_hold_a_table_and_all_that_derives_from_it(spark, scratch):
    out = os.path.join(scratch, "out")
    good = _store(spark, os.path.join(scratch, "good"), [item(1, 10, 1, 7, 10.0, DAY)])
    rows = {r.table_name: r for r in audit.audited_refresh(spark, good, out).collect()}
    assert len(rows) == 15 and all(r.published and r.blocked_by is None for r in rows.values())
    assert (rows["fct_orders"].row_count, rows["order_item_bridge"].row_count) == (1, 1)

    # a repeated line id is an error: the run publishes the rest, writes its report and then fails
    repeated = _store(spark, os.path.join(scratch, "repeated"), [item(1, 10, 1, 7, 99.0, DAY)] * 2)
    before = set(os.listdir(os.path.join(out, "_audits")))
    with pytest.raises(audit.TablesHeld, match="fct_orders"):
        audit.audited_refresh(spark, repeated, out)
    (report,) = set(os.listdir(os.path.join(out, "_audits"))) - before
    results = spark.read.parquet(os.path.join(out, "_audits", report))
    assert [(r.table_name, r.column_name, r.failures) for r in results.where("result = 'error'").collect()] == [("shop_order_items", "id", 1)]
    assert [r.order_total for r in spark.read.parquet(os.path.join(out, "fct_orders")).collect()] == [10.0]


def test_grades():
    email, key = DataTest("t", "email", "unique", "warn"), DataTest("t", "id", "unique")
    orphan, strict = DataTest("t", "user_id", "relationships", "warn"), DataTest("t", "user_id", "relationships")
    assert [audit.graded(t, 1) for t in (email, key, orphan, strict)] == ["warn", "error", "warn", "warn"]
    assert [audit.graded(t, 5001) for t in (email, key, orphan, strict)] == ["error", "error", "warn", "error"]
    assert (audit.graded(key, 0), audit.graded(orphan, None)) == ("pass", "skipped")
