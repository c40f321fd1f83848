"""Runs of data tests that keep what they found: a report, the failing rows, and a failed run where there are errors."""

from __future__ import annotations

import os
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from shoplens.config import DEFAULT_CONFIG
from shoplens.operators.quality import DECLARED_TESTS, DataTest, count_failures, failing_rows, row_metrics
from shoplens.plans.models import ShopModels
from shoplens.plans.storage import write_table
from shoplens.sources import run_folder

REPORT = "table_name string, column_name string, test_kind string, tested_rows long, failures long, status string"

IN_WINDOW = f"created_at >= timestamp '{DEFAULT_CONFIG.start_date}' and created_at <= timestamp '{DEFAULT_CONFIG.end_date}'"
#: Known issues of the raw tables: they only warn until they grow.
KNOWN_ISSUES = [
    DataTest("shop_users", "email", "unique", where="email is not null", error_above=5000),
    DataTest("shop_users", "age", "accepted_range", "warn", low=13, high=120, where=IN_WINDOW),
    DataTest("shop_order_items", "user_id", "relationships", parent=("shop_users", "id"), where="status = 'Complete'", error_above=5000),
    DataTest("shop_order_items", "product_id", "relationships", parent=("shop_products", "id"), where="status = 'Complete'", error_above=5000),
    DataTest("shop_orders", "user_id", "not_null"),
]


class DataTestsFailed(Exception):
    """Some tests ended as errors."""


def write_observed(df: DataFrame, path: str, tests: Sequence[DataTest], layout: tuple = ()) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Replace the table at ``path``; return it with (rows tested, failures) of tests by row, counted while it is written."""
    if not tests:
        return write_table(df, path, *layout), []
    seen = Observation()
    stored = write_table(df, path, *layout, observe=seen, metrics=row_metrics(tests))
    return stored, [(seen.get[f"tested_{i}"], seen.get[f"failures_{i}"]) for i in range(len(tests))]


def run_data_tests(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    tests: Sequence[DataTest],
    out: str,
    counted: dict[DataTest, tuple[int, int]] | None = None,
    keep_rows: bool = True,
    fail_on_error: bool = True,
) -> DataFrame:
    """Run tests on ``tables``; one row per test with the rows tested, the failures and pass, warn or error.

    The report is stored below ``out``, and with ``keep_rows`` so are the rows that each test fails, under
    ``failing_rows/<table>.<column>.<kind>``. Only then does a run with an error raise, or warn without
    ``fail_on_error``. Tests that are ``counted`` already aren't counted again.
    """
    counted = counted or {}
    rest = [t for t in tests if t not in counted]
    counted = counted | dict(zip(rest, count_failures(tables, rest)))
    counts = [counted[t] for t in tests]
    report = [(t.table, t.column, t.kind, rows, failures, t.status(failures)) for t, (rows, failures) in zip(tests, counts)]
    for test, (_, failures) in zip(tests, counts):
        if keep_rows and failures:
            failing_rows(tables, test).write.mode("overwrite").parquet(os.path.join(out, "failing_rows", f"{test.table}.{test.column}.{test.kind}"))
    stored = write_table(spark.createDataFrame(report, REPORT), os.path.join(out, "report"))
    errors = [f"{r[0]}.{r[1]} {r[2]}" for r in report if r[-1] == "error"]
    if errors:
        message = f"data tests failed: {', '.join(errors)}; see {out}"
        if fail_on_error:
            raise DataTestsFailed(message)
        warnings.warn(message, stacklevel=2)
    return stored


def declared_data_tests(spark: SparkSession, location: str) -> DataFrame:
    """The declared tests of the raw tables and the models. Errors give a warning, so that the report can be returned.

    Each model is stored before the next ones read it, and its tests by row are counted while it is written.
    """
    out = run_folder(spark, "declared-tests")
    m = ShopModels(spark, location)
    tables = {n: m.raw(n) for n in ("shop_users", "shop_orders", "shop_order_items", "shop_products")}
    counted = {}
    for name in ("stage_users", "stage_orders", "stage_order_items", "stage_products", "order_items_enriched", "dim_users", "dim_products", "order_rollup", "fct_orders"):
        by_row = [t for t in DECLARED_TESTS if t.table == name and t.by_row]
        tables[name], counts = write_observed(getattr(m, name), os.path.join(out, name), by_row)
        setattr(m, name, tables[name])
        counted |= dict(zip(by_row, counts))
    return run_data_tests(spark, tables, DECLARED_TESTS, out, counted, keep_rows=False, fail_on_error=False).drop("tested_rows")


def data_tests_with_thresholds(spark: SparkSession, location: str) -> DataFrame:
    """Tests of known issues, with row filters and limits; the failing rows are kept. Errors give a warning here."""
    m = ShopModels(spark, location)
    tables = {n: m.raw(n) for n in ("shop_users", "shop_orders", "shop_order_items", "shop_products")}
    report = run_data_tests(spark, tables, KNOWN_ISSUES, run_folder(spark, "known-issues"), fail_on_error=False)
    return report.replace({"accepted_range": "range", "relationships": "relationship"}, subset="test_kind")


#: What ``data_tests_with_thresholds`` returns, stated in DuckDB SQL.
KNOWN_ISSUES_SQL = """
WITH tests AS (
  SELECT 'shop_users' AS table_name, 'email' AS column_name, 'unique' AS test_kind, count(email) AS tested_rows,
    (SELECT count(*) FROM (SELECT email FROM shop_users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)) AS failures, 5000 AS most
  FROM shop_users
  UNION ALL
  SELECT 'shop_users', 'age', 'range', count(*), count(*) FILTER (WHERE age < 13 OR age > 120), NULL
  FROM shop_users WHERE created_at BETWEEN TIMESTAMPTZ '2019-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
  UNION ALL
  SELECT 'shop_order_items', 'user_id', 'relationship', count(*), count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM shop_users)), 5000
  FROM shop_order_items WHERE status = 'Complete'
  UNION ALL
  SELECT 'shop_order_items', 'product_id', 'relationship', count(*), count(*) FILTER (WHERE product_id NOT IN (SELECT id FROM shop_products)), 5000
  FROM shop_order_items WHERE status = 'Complete'
  UNION ALL
  SELECT 'shop_orders', 'user_id', 'not_null', count(*), count(*) - count(user_id), 0 FROM shop_orders)
SELECT table_name, column_name, test_kind, tested_rows, failures,
  CASE WHEN failures > most THEN 'error' WHEN failures > 0 AND test_kind <> 'not_null' THEN 'warn' ELSE 'pass' END AS status
FROM tests"""
