"""Predictions with Spark ML: who buys again, how customers group, and how many units will sell.

Every feature comes from before its cutoff. Models learn from earlier periods of the same length as the one they
predict, so nothing of the future reaches them, and training stays distributed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import money_sum
from shoplens.operators.visits import REVENUE_STATUSES
from shoplens.sources.writers import run_folder, storage_root

FEATURES = [
    "orders", "spend", "recent_orders", "days_since_order", "tenure_days", "recent_events", "recent_cart_adds", "days_since_event",
]
#: Days that count as recent, and the days since an event that never happened.
RECENT_DAYS, NEVER = 90, 3650
#: Earlier periods that a purchase model learns from.
PERIODS = 4
HORIZON_DAYS = 28


def _sold(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_status").isin(*REVENUE_STATUSES) & F.col("user_id").isNotNull())


def features_at(orders: DataFrame, stage_events: DataFrame, times: list[datetime], horizon_days: int = 0) -> DataFrame:
    """(period, user_id, ``FEATURES``, buys): ``customer_features`` at each of ``times``, by its place in that list.

    ``buys`` counts the customer's orders in the ``horizon_days`` from that time, as far as the latest of ``times``.
    Orders and events are read and brought together once, however many times there are.
    """
    last = F.lit(max(times))
    age = lambda at, c: F.datediff(F.lit(at.date()), F.to_date(c))

    def per_period(rows: DataFrame, date: str, measures: Callable[[datetime, Column], dict[str, Column]]) -> DataFrame:
        found = [measures(at, F.col(date) < F.lit(at)) for at in times]
        periods = [F.struct(F.lit(k).alias("period"), *(c.alias(n) for n, c in m.items())) for k, m in enumerate(found)]
        return rows.groupBy("user_id").agg(F.array(*periods).alias("_periods")).select("user_id", F.inline("_periods"))

    bought = per_period(_sold(orders).where(F.col("order_date") < last), "order_date", lambda at, past: {
        "orders": F.count_if(past), "spend": money_sum(F.when(past, F.col("order_total"))),
        "recent_orders": F.count_if(past & (age(at, "order_date") <= RECENT_DAYS)),
        "days_since_order": F.min(F.when(past, age(at, "order_date"))), "tenure_days": F.max(F.when(past, age(at, "order_date"))),
        "buys": F.count_if(~past & (F.col("order_date") < F.lit(at + timedelta(days=horizon_days))))})
    seen = stage_events.where((F.col("event_timestamp") < last) & F.col("user_id").isNotNull()).select(
        "event_id", "user_id", "event_timestamp", (F.col("event_category") == "Add to Cart").alias("_cart")).dropDuplicates(["event_id"])
    browsed = per_period(seen, "event_timestamp", lambda at, past: {
        "recent_events": F.count_if(past & (age(at, "event_timestamp") <= RECENT_DAYS)),
        "recent_cart_adds": F.count_if(past & (age(at, "event_timestamp") <= RECENT_DAYS) & F.col("_cart")),
        "days_since_event": F.min(F.when(past, age(at, "event_timestamp")))})
    known = (F.col("orders") > 0) | F.col("days_since_event").isNotNull()
    missing = {c: NEVER if c.startswith("days_since") else 0 for c in FEATURES} | {"buys": 0}
    rows = bought.join(browsed, ["user_id", "period"], "full_outer").where(known)
    return rows.select("period", "user_id", *(F.col(c).cast("double").alias(c) for c in FEATURES), "buys").fillna(missing)


def customer_features(orders: DataFrame, stage_events: DataFrame, at: datetime) -> DataFrame:
    """One row per customer who bought or browsed before ``at``: ``FEATURES`` as plain numbers."""
    return features_at(orders, stage_events, [at]).select("user_id", *FEATURES)


def _vectors(rows: DataFrame) -> DataFrame:
    """Features on a log scale, since counts and spend are heavily skewed."""
    scaled = rows.withColumns({f"_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in FEATURES})
    return VectorAssembler(inputCols=[f"_{c}" for c in FEATURES], outputCol="features").transform(scaled).drop(*(f"_{c}" for c in FEATURES))


def purchase_probability(orders: DataFrame, stage_events: DataFrame, at: datetime, horizon_days: int) -> DataFrame:
    """``customer_features`` at ``at`` with ``probability``, that of an order in the next ``horizon_days``.

    A logistic regression learns from the ``PERIODS`` periods of that length before ``at``. Without any customer
    in them there is nothing to learn, and the probability is NULL.
    """
    storage_root(orders.sparkSession)
    times = [at - timedelta(days=k * horizon_days) for k in range(PERIODS + 1)]
    # the model passes over its examples several times
    rows = features_at(orders, stage_events, times, horizon_days).checkpoint()
    known = _vectors(rows.where("period > 0")).select("features", (F.col("buys") > 0).cast("double").alias("label"))
    now = rows.where("period = 0").select("user_id", *FEATURES)
    if not known.head(1):
        return now.withColumn("probability", F.lit(None).cast("double"))
    # A fitted model holds its session, which can't go to tasks once metrics were observed in it; a stored one doesn't.
    folder = run_folder(orders.sparkSession, "purchase-model")
    LogisticRegression(regParam=0.001, maxIter=50).fit(known).save(folder)
    model = LogisticRegressionModel.load(folder)
    scored = model.transform(_vectors(now))
    return scored.select("user_id", *FEATURES, vector_to_array("probability")[1].alias("probability"))


def behavioural_clusters(features: DataFrame, clusters: int = 5) -> DataFrame:
    """Customers with the number of their cluster, by k-means over standardised features; no customers, no rows."""
    rows = _vectors(features)
    if not rows.head(1):
        return features.withColumn("cluster", F.lit(None).cast("int"))
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    model: PipelineModel = Pipeline(stages=[scaler, KMeans(k=clusters, seed=7, featuresCol="scaled", predictionCol="cluster")]).fit(rows)
    return model.transform(rows).select("user_id", "cluster", *FEATURES)


def demand_forecast(enriched: DataFrame, at: datetime, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """(category, day, expected_units) for each day of the ``horizon_days`` from ``at``.

    Completed units per category and day, days without sales as 0, are predicted by a linear regression from values
    that are at least ``horizon_days`` old: recent means, the same weekday, and the same weekday a year before.
    """
    today = F.lit(at.date())
    sold = enriched.where(F.col("order_complete") & (F.col("order_date") < F.lit(at)) & F.col("category").isNotNull())
    daily = sold.groupBy("category", F.to_date("order_date").alias("day")).agg(F.sum("quantity").cast("double").alias("units"))
    days = daily.groupBy("category").agg(F.min("day").alias("_first")).select(
        "category", F.explode(F.sequence("_first", F.date_add(today, horizon_days - 1))).alias("day"))
    series = days.join(daily, ["category", "day"], "left").withColumn(
        "units", F.when(F.col("day") < today, F.coalesce("units", F.lit(0.0))))
    order = Window.partitionBy("category").orderBy("day")
    mean = lambda n: F.avg("units").over(order.rowsBetween(-horizon_days - n + 1, -horizon_days))
    week = -(-horizon_days // 7) * 7
    weekday = reduce(lambda a, b: a + b, [F.lag("units", week + 7 * k).over(order) for k in range(4)]) / 4
    inputs = {"month_mean": mean(28), "quarter_mean": mean(91), "weekday_mean": weekday, "year_ago": F.lag("units", 364).over(order)}
    rows = series.withColumns(inputs).dropna(subset=["weekday_mean"]).fillna(0.0, subset=["year_ago"])
    rows = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(rows)
    known = rows.where(F.col("day") < today)
    future = rows.where(F.col("day") >= today)
    if not known.head(1):
        return future.select("category", "day", F.lit(None).cast("double").alias("expected_units"))
    model = LinearRegression(labelCol="units", regParam=0.01).fit(known)
    return model.transform(future).select("category", "day", F.greatest("prediction", F.lit(0.0)).alias("expected_units"))
