"""Stateful runs: full refresh, incremental refreshes of the two facts, schema sync and
type-2 product history. Each run reads its previous state from storage and writes
the next state back, so it can be repeated or resumed after a failure."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig, utc
from shoplens.operators import customers, enrich, history, maintenance, orders, products, reports, revenue, staging
from shoplens.plans import journal
from shoplens.plans.models import ShopModels
from shoplens.plans.storage import finish_upsert, replace_table, table_exists, upsert_partitions, write_table
from shoplens.sources import read_source, run_folder

EPOCH = utc(1970, 1, 1)
ORDER_PARTITION = "order_date_part"
DAILY_PARTITION = "revenue_date_part"
FACT_SORT = ("user_id", "order_status")
#: Partition grain of the stored facts: "day", "month" or "year". A month keeps files large on a few years of
#: data; "day" suits a table that receives millions of orders a day.
PARTITION_GRAIN = "month"


def partition_value(ts_or_date: str, grain: str = PARTITION_GRAIN):
    """The partition a date or timestamp falls in, as a date (the first day of its grain)."""
    return F.to_date(F.date_trunc(grain, F.col(ts_or_date)))


def _first_day(day: date, grain: str) -> date:
    """``partition_value`` of a single date."""
    return {"day": day, "month": day.replace(day=1), "year": day.replace(month=1, day=1)}[grain]


def _new_path(base: str, label: str) -> str:
    """A fresh staging folder beside (never inside) the table at ``base``."""
    parent, name = os.path.split(base.rstrip("/"))
    return os.path.join(parent, "_staging", f"{name}-{label}-{datetime.now().strftime('%Y%m%d%H%M%S%f')}")


# ------------------------------------------------------------------ order fact


def stored_fct_orders(fct: DataFrame) -> DataFrame:
    """The order fact as stored: every column plus its date partition column."""
    return fct.withColumn(ORDER_PARTITION, partition_value("order_date"))


def build_fct_orders_table(spark: SparkSession, path: str, m: ShopModels) -> DataFrame:
    """Full build of the stored order fact, partitioned by order date, sorted by buyer and status."""
    return write_table(stored_fct_orders(m.fct_orders), path, ORDER_PARTITION, FACT_SORT)


def latest_value(df: DataFrame, col: str):
    """The latest value of ``col`` (one global max: a single row reaches the driver)."""
    return df.agg(F.max(col)).first()[0]


def rebuild_orders(
    spark: SparkSession, path: str, stored: DataFrame, rollup: DataFrame, label: str, cfg: RunConfig = DEFAULT_CONFIG, carry_history: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Upsert these orders into the stored order fact, numbered on from each buyer's stored earlier ones.

    ``stored`` is the fact at ``path``; ``rollup`` must hold all later orders of its buyers too. Returns the new table
    and the rows upserted.
    """
    slice_ = write_table(rollup, _new_path(path, f"{label}-slice"))
    seeds = maintenance.sequence_seeds(stored, slice_) if carry_history else None
    batch = write_table(stored_fct_orders(maintenance.continue_sequence(slice_, seeds, cfg)), _new_path(path, f"{label}-batch"))
    # order ids are unique in the batch: it is grouped by order_id
    table = upsert_partitions(spark, path, batch, "order_id", ORDER_PARTITION, _new_path(path, label), FACT_SORT, check_keys=False)
    return table, batch


def rollup_since(m: ShopModels, start: Column) -> DataFrame:
    """Orders dated at or after ``start`` with their line totals; older ones and their lines are left out before any join."""
    recent = F.col("order_date") >= start
    return orders.order_rollup(m.stage_orders.where(recent), m.order_items_enriched.where(recent))


def incremental_orders(
    spark: SparkSession, path: str, m: ShopModels, cfg: RunConfig = DEFAULT_CONFIG, carry_history: bool = True, rollup: DataFrame | None = None
) -> DataFrame:
    """Refresh the stored order fact with a lookback, then upsert by ``order_id``.

    Orders dated at or after (latest stored ``order_date`` - ``cfg.lookback_days``) are
    rebuilt from the sources. Their sequence columns continue from each buyer's last
    stored order before the cutoff; ``carry_history=False`` restarts them inside the slice
    instead. Only the date partitions touched are rewritten. An empty or missing target
    gets a full build. The cutoff is noted in the table's journal before anything is
    written: if a run stops midway, the next one starts from the same cutoff, not from
    what the stopped one has left.

    ``rollup`` may bring the orders with their line totals where they are stored already, as when many refreshes follow
    each other. It must reach back to the cutoff; a full build still reads the sources.
    """
    if not table_exists(spark, path):
        return build_fct_orders_table(spark, path, m)
    finish_upsert(spark, path, ORDER_PARTITION)
    stored = spark.read.parquet(path)
    cutoff = journal.unfinished(spark, path).get("cutoff_micros")
    if cutoff is None:
        latest = stored.agg(F.unix_micros(F.max("order_date"))).first()[0]
        if latest is None:
            return build_fct_orders_table(spark, path, m)
        cutoff = latest - timedelta(days=cfg.lookback_days) // timedelta(microseconds=1)
        journal.note(spark, path, cutoff_micros=cutoff)
    start = F.timestamp_micros(F.lit(cutoff))
    rollup = rollup_since(m, start) if rollup is None else rollup.where(F.col("order_date") >= start)
    return rebuild_orders(spark, path, stored, rollup, "orders", cfg, carry_history)[0]


# ------------------------------------------------------------------ daily revenue


def stored_daily(daily: DataFrame) -> DataFrame:
    return daily.withColumn(DAILY_PARTITION, partition_value("revenue_date"))


def build_daily_table(spark: SparkSession, path: str, fct: DataFrame) -> DataFrame:
    """Full build of the stored daily fact, partitioned by revenue date."""
    return write_table(stored_daily(revenue.fct_daily_revenue(fct)), path, DAILY_PARTITION, ("revenue_date",))


def refresh_days(spark: SparkSession, path: str, fct: DataFrame, days: list[date]) -> DataFrame:
    """Re-derive the stored daily fact after the orders of some days have changed.

    Only those days are summed up again. Moving averages, last year's values and the status are then derived for all
    stored days, one row each, since a new day also shifts what stands 365 rows before a later one. Rows that differ
    from the stored ones are upserted; partitions without such a row keep their files. A day that has lost all
    its orders loses its row.
    """
    stored = spark.read.parquet(path)
    months = F.col(ORDER_PARTITION).isin(sorted({_first_day(d, PARTITION_GRAIN) for d in days}))
    changed = fct.where(months & F.to_date("order_date").isin(days))
    fresh = revenue.daily_ratios(revenue.daily_rollup(changed))
    others = stored.where(~F.col("revenue_date").isin(days)).select(*fresh.columns)
    rows = stored_daily(revenue.daily_windows(fresh.unionByName(others))).select(*stored.columns)
    differing = write_table(rows.subtract(stored), _new_path(path, "daily-batch"))
    empty = write_table(stored.select("revenue_date").subtract(rows.select("revenue_date")), _new_path(path, "daily-empty"))
    return upsert_partitions(
        spark, path, differing, "revenue_date", DAILY_PARTITION, _new_path(path, "daily"), ("revenue_date",), remove=empty)


def incremental_daily_revenue(
    spark: SparkSession, path: str, fct: DataFrame, cfg: RunConfig = DEFAULT_CONFIG, carry_history: bool = True
) -> DataFrame:
    """Refresh the stored daily fact from the order fact with a lookback, upserting by day.

    Days on or after (latest stored ``revenue_date`` - ``cfg.lookback_days``) are rebuilt.
    Their row-ordered windows reach back into the stored days, so moving averages and
    year-ago values stay continuous; ``carry_history=False`` windows the slice alone.
    """
    if not table_exists(spark, path):
        return build_daily_table(spark, path, fct)
    finish_upsert(spark, path, DAILY_PARTITION)
    latest = latest_value(spark.read.parquet(path), "revenue_date")
    if latest is None:
        return build_daily_table(spark, path, fct)
    cutoff = latest - timedelta(days=cfg.lookback_days)
    recent = fct.where((F.col(ORDER_PARTITION) >= F.lit(_first_day(cutoff, PARTITION_GRAIN))) & (F.to_date("order_date") >= F.lit(cutoff)))
    if carry_history:
        # bounded by the days of the lookback and those since
        return refresh_days(spark, path, fct, [r[0] for r in recent.select(F.to_date("order_date")).distinct().collect()])
    rebuilt = write_table(stored_daily(revenue.fct_daily_revenue(recent)), _new_path(path, "daily-batch"))
    return upsert_partitions(spark, path, rebuilt, "revenue_date", DAILY_PARTITION, _new_path(path, "daily"), ("revenue_date",))


# ------------------------------------------------------------------ schema sync


def sync_and_upsert(spark: SparkSession, path: str, batch: DataFrame, key: str) -> DataFrame:
    """Give the stored table the batch's columns, then upsert the batch by ``key`` (a full rewrite)."""
    maintenance.assert_unique_keys(batch, key)
    target = spark.read.parquet(path)
    merged = maintenance.keyed_upsert(maintenance.schema_sync(target, batch), batch, key)
    return replace_table(spark, path, merged, _new_path(path, "sync"))


# ------------------------------------------------------------------ product history


def extract_times(extracts: DataFrame) -> list[datetime]:
    """Distinct extract times in order (one row per extract reaches the driver)."""
    times = extracts.select(F.unix_micros("extracted_at").alias("t")).distinct().orderBy("t").collect()
    return [EPOCH + timedelta(microseconds=r.t) for r in times]


def product_snapshot_history(
    spark: SparkSession,
    extracts: DataFrame,
    current: DataFrame,
    folder: str,
    current_as_of: datetime = utc(2025, 1, 2, 2),
) -> DataFrame:
    """Type-2 history over every extract, then the current catalogue.

    All extracts that have arrived are one run, however many they are. The history is stored after it, and the run on
    the current catalogue starts from the stored state.
    """
    hist = spark.createDataFrame([], history.SNAPSHOT_SCHEMA)
    times = extract_times(extracts)
    if times:
        hist = write_table(history.scd2_snapshots(hist, history.catalogue_rows(extracts), times), os.path.join(folder, "extracts"))
    return write_table(history.scd2_snapshot(hist, history.catalogue_rows(current), current_as_of), os.path.join(folder, "current"))


def product_history_by_updated_at(spark: SparkSession, extracts: DataFrame, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """History driven by the source's ``updated_at``: the extracts are applied to the ``stored`` one and it is stored again."""
    hist = stored or spark.createDataFrame([], history.UPDATED_AT_SCHEMA)
    times = extract_times(extracts)
    return write_table(history.history_by_updated_at(hist, extracts, times) if times else hist, os.path.join(folder, "history"))


# ------------------------------------------------------------------ full refresh

FULL_REFRESH_TABLES = (
    "stage_users", "stage_orders", "stage_order_items", "stage_products", "stage_events", "dim_users",
    "dim_products", "fct_orders", "fct_daily_revenue", "customer_cohorts_report", "executive_dashboard",
    "product_performance_report",
)


def full_refresh(spark: SparkSession, location: str, out: str, cfg: RunConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rebuild every model from the raw tables in dependency order and write each one.

    Each layer is written and read back before the next reads it, so downstream models
    start from stored tables (short lineage, and the shared enrichment is computed once
    for its three consumers). Tables are replaced, never appended; the two facts are
    partitioned by date. ``cfg.as_of`` is the single run time used everywhere. Returns
    one row per written table with the rows read back from it.
    """

    def p(name: str) -> str:
        return os.path.join(out, name)

    raw = {n: read_source(spark, location, n) for n in ("shop_users", "shop_orders", "shop_order_items",
                                                          "shop_products", "web_events")}
    su = write_table(staging.stage_users(raw["shop_users"], cfg), p("stage_users"))
    so = write_table(staging.stage_orders(raw["shop_orders"], cfg), p("stage_orders"))
    si = write_table(staging.stage_order_items(raw["shop_order_items"], cfg), p("stage_order_items"))
    sp = write_table(staging.stage_products(raw["shop_products"]), p("stage_products"))
    write_table(staging.stage_events(raw["web_events"], cfg), p("stage_events"))
    enriched = write_table(enrich.order_items_enriched(si, sp, so, su), p("_intermediate/order_items_enriched"))
    du = write_table(customers.dim_users(su, customers.user_order_history(enriched, cfg), cfg), p("dim_users"))
    dp = write_table(products.dim_products(sp, products.product_metrics(enriched, cfg)), p("dim_products"))
    rollup = write_table(orders.order_rollup(so, enriched), p("_intermediate/order_rollup"))
    fo = write_table(stored_fct_orders(orders.numbered_orders(rollup, cfg)), p("fct_orders"), ORDER_PARTITION, FACT_SORT)
    fd = write_table(stored_daily(revenue.fct_daily_revenue(fo)), p("fct_daily_revenue"), DAILY_PARTITION,
                     ("revenue_date",))
    write_table(reports.rpt_customer_cohorts(fo), p("customer_cohorts_report"))
    write_table(reports.rpt_executive_dashboard(fd, du, dp, cfg), p("executive_dashboard"))
    write_table(reports.rpt_product_performance(dp), p("product_performance_report"))
    counts = [
        spark.read.parquet(p(n)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in FULL_REFRESH_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def full_refresh_run(spark: SparkSession, location: str) -> DataFrame:
    """Entry point: a full refresh into a new folder under the shared storage root."""
    return full_refresh(spark, location, run_folder(spark, "full-refresh"))
