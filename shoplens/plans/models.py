"""The model chain, built lazily from a folder of raw tables.

``ShopModels`` wires the operators in dependency order. Every attribute is
a lazy DataFrame; nothing runs until an action, and Catalyst plans each
requested output as one query, pruning the columns and models it does not
need. ``full_refresh`` (in ``plans.refresh``) instead materialises each
layer to storage so that later layers read it back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.operators import customers, enrich, orders, products, reports, revenue, staging
from shoplens.plans.storage import write_table
from shoplens.sources import read_source


class ShopModels:
    """All models of one build over the raw tables stored at ``location``."""

    def __init__(self, spark: SparkSession, location: str, cfg: RunConfig = DEFAULT_CONFIG, raw=None):
        self.spark = spark
        self.location = location
        self.cfg = cfg
        self._raw = dict(raw or {})

    def store(self, folder: str, name: str, columns: Sequence[str] = ()) -> "ShopModels":
        """Write a model below ``folder``, so that all that derives from it later reads the stored rows.

        With ``columns`` only those are computed and stored. The others stay part of the model, but a result that
        really reads one of them fails.
        """
        model = getattr(self, name)
        absent = [f for f in model.schema.fields if columns and f.name not in columns]
        stored = write_table(model.select(*columns) if columns else model, os.path.join(folder, name))
        setattr(self, name, stored.select("*", *[F.raise_error(F.lit(f"{name}.{f.name} was not stored")).cast(f.dataType).alias(f.name) for f in absent]))
        return self

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_source(self.spark, self.location, name)
        return self._raw[name]

    # staging
    @cached_property
    def stage_users(self) -> DataFrame:
        return staging.stage_users(self.raw("shop_users"), self.cfg)

    @cached_property
    def stage_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw("shop_orders"), self.cfg)

    @cached_property
    def stage_order_items(self) -> DataFrame:
        return staging.stage_order_items(self.raw("shop_order_items"), self.cfg)

    @cached_property
    def stage_products(self) -> DataFrame:
        return staging.stage_products(self.raw("shop_products"))

    @cached_property
    def stage_events(self) -> DataFrame:
        return staging.stage_events(self.raw("web_events"), self.cfg)

    # enrichment
    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return enrich.order_items_enriched(
            self.stage_order_items, self.stage_products, self.stage_orders, self.stage_users
        )

    @cached_property
    def order_item_bridge(self) -> DataFrame:
        return enrich.order_item_bridge(self.order_items_enriched)

    # customers and products
    @cached_property
    def user_order_history(self) -> DataFrame:
        return customers.user_order_history(self.order_items_enriched, self.cfg)

    @cached_property
    def dim_users(self) -> DataFrame:
        return customers.dim_users(self.stage_users, self.user_order_history, self.cfg)

    @cached_property
    def product_metrics(self) -> DataFrame:
        return products.product_metrics(self.order_items_enriched, self.cfg)

    @cached_property
    def dim_products(self) -> DataFrame:
        return products.dim_products(self.stage_products, self.product_metrics)

    # facts
    @cached_property
    def order_rollup(self) -> DataFrame:
        """Orders with their line totals, for results that don't need a buyer's order sequence."""
        return orders.order_rollup(self.stage_orders, self.order_items_enriched)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return orders.numbered_orders(self.order_rollup, self.cfg)

    @cached_property
    def fct_daily_revenue(self) -> DataFrame:
        return revenue.fct_daily_revenue(self.fct_orders)

    # reports
    @cached_property
    def customer_cohorts_report(self) -> DataFrame:
        return reports.rpt_customer_cohorts(self.order_rollup)

    @cached_property
    def executive_dashboard(self) -> DataFrame:
        return reports.rpt_executive_dashboard(self.fct_daily_revenue, self.dim_users, self.dim_products, self.cfg)

    @cached_property
    def product_performance_report(self) -> DataFrame:
        return reports.rpt_product_performance(self.dim_products)
