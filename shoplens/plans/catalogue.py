"""Results in Spark's catalogue, where SQL users find them by name: staging as views, everything built on it as tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.plans.models import ShopModels
from shoplens.plans.refresh import DAILY_PARTITION, FACT_SORT, ORDER_PARTITION, stored_daily, stored_fct_orders
from shoplens.plans.storage import write_table
from shoplens.sources import run_folder

VIEWS = ("stage_users", "stage_orders", "stage_order_items", "stage_products", "stage_events")
TABLES = (
    "dim_users", "dim_products", "fct_orders", "fct_daily_revenue", "customer_cohorts_report", "executive_dashboard",
    "product_performance_report",
)
#: How the partitioned tables are stored: their added column, and the partition and sort columns.
LAYOUTS = {
    "fct_orders": (stored_fct_orders, ORDER_PARTITION, FACT_SORT),
    "fct_daily_revenue": (stored_daily, DAILY_PARTITION, ("revenue_date",)),
}


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` readable as ``name`` without storing it. The view belongs to the session and replaces an earlier one."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_table(df: DataFrame, name: str, path: str, *layout) -> DataFrame:
    """Store ``df`` at ``path`` and make it readable as ``name``.

    The name leads to its earlier table until the new one is complete. ``layout`` is as for ``write_table``.
    """
    spark = df.sparkSession
    write_table(df, path, *layout)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")
    if layout:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def refresh_views(spark: SparkSession, names: tuple[str, ...] = VIEWS) -> None:
    """Let the views of this session see raw files that were added or replaced since they were published."""
    for name in names:
        spark.catalog.refreshTable(name)


def publish_layers(spark: SparkSession, location: str, out: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish every staging result as a view, and the dimensions, facts and reports as tables below ``out``.

    Each table is stored before the next ones read it. Returns one row per name with the rows read back under it.
    """
    m = ShopModels(spark, location, cfg)
    counts = [(name, "view", publish_view(getattr(m, name), name).count()) for name in VIEWS]
    m.store(os.path.join(out, "_intermediate"), "order_items_enriched").store(os.path.join(out, "_intermediate"), "order_rollup")
    for name in TABLES:
        stored_as, *layout = LAYOUTS.get(name, (lambda df: df,))
        table = publish_table(stored_as(getattr(m, name)), name, os.path.join(out, name), *layout)
        setattr(m, name, table)
        counts.append((name, "table", table.count()))
    return spark.createDataFrame(counts, "relation_name string, kind string, row_count long")


def publish_catalogue(spark: SparkSession, location: str) -> DataFrame:
    """Publish all layers; the tables are stored in a new folder under the shared storage root."""
    return publish_layers(spark, location, run_folder(spark, "catalogue"))
