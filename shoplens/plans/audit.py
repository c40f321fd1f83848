"""A full refresh behind a quality gate: every table is tested before it replaces its earlier version."""

from __future__ import annotations

import os
import uuid
import warnings
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.operators import customers, enrich, orders, products, quality, reports, revenue, staging
from shoplens.plans.data_tests import write_observed
from shoplens.plans.refresh import DAILY_PARTITION, FACT_SORT, ORDER_PARTITION, stored_daily, stored_fct_orders
from shoplens.plans.storage import write_table
from shoplens.sources import load_lookup, read_sources, run_folder

RAW_TABLES = ("shop_users", "shop_orders", "shop_order_items", "shop_products", "web_events")
LOOKUPS = ("segment_rules", "category_tree")
#: Failures up to which a test only warns, unless it checks an id for repeats.
TOLERATED = 5000
TEST_RESULTS = "table_name string, column_name string, test_kind string, failures long, result string"
OUTCOME = "table_name string, published boolean, row_count long, blocked_by string"


class TablesHeld(Exception):
    """Some tables kept their earlier version, because they or their sources have errors."""


class Step(NamedTuple):
    """How a table is built, from which tables, and how its folder is partitioned and sorted."""

    needs: tuple[str, ...]
    build: Callable[[dict[str, DataFrame], RunConfig], DataFrame]
    layout: tuple = ()


#: These are only stored for the tables built on them.
ENRICHED, ROLLUP = "order_items_enriched", "order_rollup"
STEPS = {
    "stage_users": Step(("shop_users",), lambda t, cfg: staging.stage_users(t["shop_users"], cfg)),
    "stage_orders": Step(("shop_orders",), lambda t, cfg: staging.stage_orders(t["shop_orders"], cfg)),
    "stage_order_items": Step(("shop_order_items",), lambda t, cfg: staging.stage_order_items(t["shop_order_items"], cfg)),
    "stage_products": Step(("shop_products",), lambda t, cfg: staging.stage_products(t["shop_products"])),
    "stage_events": Step(("web_events",), lambda t, cfg: staging.stage_events(t["web_events"], cfg)),
    "load_segment_rules": Step(("segment_rules",), lambda t, cfg: t["segment_rules"]),
    "load_category_tree": Step(("category_tree",), lambda t, cfg: t["category_tree"]),
    ENRICHED: Step(
        ("stage_order_items", "stage_products", "stage_orders", "stage_users"),
        lambda t, cfg: enrich.order_items_enriched(t["stage_order_items"], t["stage_products"], t["stage_orders"], t["stage_users"])),
    "order_item_bridge": Step((ENRICHED,), lambda t, cfg: enrich.order_item_bridge(t[ENRICHED])),
    "dim_users": Step(
        ("stage_users", ENRICHED), lambda t, cfg: customers.dim_users(t["stage_users"], customers.user_order_history(t[ENRICHED], cfg), cfg)),
    "dim_products": Step(
        ("stage_products", ENRICHED), lambda t, cfg: products.dim_products(t["stage_products"], products.product_metrics(t[ENRICHED], cfg))),
    ROLLUP: Step(("stage_orders", ENRICHED), lambda t, cfg: orders.order_rollup(t["stage_orders"], t[ENRICHED])),
    "fct_orders": Step((ROLLUP,), lambda t, cfg: stored_fct_orders(orders.numbered_orders(t[ROLLUP], cfg)), (ORDER_PARTITION, FACT_SORT)),
    "fct_daily_revenue": Step(
        ("fct_orders",), lambda t, cfg: stored_daily(revenue.fct_daily_revenue(t["fct_orders"])), (DAILY_PARTITION, ("revenue_date",))),
    "customer_cohorts_report": Step(("fct_orders",), lambda t, cfg: reports.rpt_customer_cohorts(t["fct_orders"])),
    "executive_dashboard": Step(
        ("fct_daily_revenue", "dim_users", "dim_products"),
        lambda t, cfg: reports.rpt_executive_dashboard(t["fct_daily_revenue"], t["dim_users"], t["dim_products"], cfg)),
    "product_performance_report": Step(("dim_products",), lambda t, cfg: reports.rpt_product_performance(t["dim_products"])),
}


def for_publishing(test: quality.DataTest) -> quality.DataTest:
    """A declared test with the limits that decide whether its table is published.

    A repeated id is always an error. Relationships and ranges that are declared as warnings never are one.
    Everything else is an error above ``TOLERATED`` failures.
    """
    if test.kind == "unique" and test.column != "email":
        return replace(test, severity="error", error_above=0)
    lenient = test.severity == "warn" and test.kind in ("relationships", "accepted_range")
    return replace(test, severity="warn" if lenient else "error", error_above=TOLERATED)


def graded(test: quality.DataTest, failures: int | None) -> str:
    """pass, warn or error; skipped where the table that a relationship refers to is held."""
    return "skipped" if failures is None else for_publishing(test).status(failures)


def _tests_of(names: tuple[str, ...]) -> list[quality.DataTest]:
    return [t for t in quality.DECLARED_TESTS if t.table in names]


def _results(tables: dict[str, DataFrame], tests: list[quality.DataTest], counted: dict[quality.DataTest, tuple[int, int]]) -> list[tuple]:
    """A row of ``TEST_RESULTS`` for each test; those that aren't ``counted`` yet run now, if their tables are there."""
    possible = [t for t in tests if t not in counted and (t.parent is None or t.parent[0] in tables)]
    needed = {n: tables[n] for t in possible for n in (t.table, *(t.parent or ())[:1])}
    counted = counted | dict(zip(possible, quality.count_failures(needed, possible)))
    found = [(t, counted.get(t, (0, None))[1]) for t in tests]
    return [(t.table, t.column, t.kind, n, graded(t, n)) for t, n in found]


def audited_refresh(
    spark: SparkSession, location: str, out: str, cfg: RunConfig = DEFAULT_CONFIG, fail_if_held: bool = True
) -> DataFrame:
    """Rebuild and test every table; publish to ``out`` those that are free of errors and built on such tables.

    New tables are stored apart and tested there; tests by row are counted while the table is written. A table with an error is held, and so is all that derives from it,
    which is not built at all; held tables keep their earlier version. Every test's failures and result are written
    below ``out/_audits`` before anything is published. Returns one row per table; ``blocked_by`` is the alphabetically
    first table whose error holds it. With ``fail_if_held`` a run that holds a table raises at its end.
    """
    run = uuid.uuid4().hex[:12]
    tables = read_sources(spark, location, RAW_TABLES) | {n: load_lookup(spark, location, n) for n in LOOKUPS}
    results = _results(tables, _tests_of(RAW_TABLES), {})
    errors = {r[0] for r in results if r[4] == "error"}
    blockers = {n: {n} & errors for n in tables}
    for name, step in STEPS.items():
        blockers[name] = set().union(*(blockers[n] for n in step.needs))
        if blockers[name]:
            continue
        tests = _tests_of((name,))
        by_row = [t for t in tests if t.by_row]
        tables[name], counts = write_observed(step.build(tables, cfg), os.path.join(out, "_staged", run, name), by_row)
        tested = _results(tables, tests, dict(zip(by_row, counts)))
        results += tested
        if any(r[4] == "error" for r in tested):
            blockers[name] = {name}
            del tables[name]
    write_table(spark.createDataFrame(results, TEST_RESULTS), os.path.join(out, "_audits", run))

    outcome = []
    for name, step in STEPS.items():
        if name in (ENRICHED, ROLLUP):
            continue
        if blockers[name]:
            outcome.append((name, False, None, min(blockers[name])))
        else:
            outcome.append((name, True, write_table(tables[name], os.path.join(out, name), *step.layout).count(), None))
    held = [name for name, published, _, _ in outcome if not published]
    if held:
        message = f"held: {', '.join(held)}; see {os.path.join(out, '_audits', run)}"
        if fail_if_held:
            raise TablesHeld(message)
        warnings.warn(message, stacklevel=2)
    return spark.createDataFrame(outcome, OUTCOME)


def audited_publish_run(spark: SparkSession, location: str) -> DataFrame:
    """An audited refresh into a new folder under the shared storage root; held tables give a warning."""
    return audited_refresh(spark, location, run_folder(spark, "audited-refresh"), fail_if_held=False)
