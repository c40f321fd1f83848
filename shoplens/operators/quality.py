"""Data-quality checks. Each check returns its violations as a DataFrame; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULT_CONFIG, RunConfig
from shoplens.functions import elapsed_hours, flag, ladder, money_sum


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts (map-side pre-aggregated)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_range(df: DataFrame, col: str, low: float, high: float) -> DataFrame:
    """Rows outside the inclusive range; NULL passes."""
    return df.where(~F.col(col).between(low, high))


UNIQUE_RAW_COLUMNS = [
    ("shop_users", "id"),
    ("shop_users", "email"),
    ("shop_orders", "order_id"),
    ("shop_order_items", "id"),
    ("shop_products", "id"),
]

NOT_NULL_RAW_COLUMNS = [
    ("shop_users", "id"),
    ("shop_users", "email"),
    ("shop_users", "created_at"),
    ("shop_orders", "order_id"),
    ("shop_orders", "user_id"),
    ("shop_order_items", "id"),
    ("shop_order_items", "order_id"),
    ("shop_products", "id"),
]

# child table, child column, parent table, parent column
RAW_RELATIONS = [
    ("shop_orders", "user_id", "shop_users", "id"),
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "id"),
    ("shop_order_items", "user_id", "shop_users", "id"),
]


def unique_key_violations(tables: dict[str, DataFrame], columns=UNIQUE_RAW_COLUMNS) -> DataFrame:
    parts = [
        check_unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"), "occurrences",
        )
        for t, c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL rows per column of one table in a single scan, as one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return counts.select(F.lit(table).alias("table_name"), F.inline(pairs))


def not_null_violations(tables: dict[str, DataFrame], columns=NOT_NULL_RAW_COLUMNS) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for t, c in columns:
        by_table.setdefault(t, []).append(c)
    return reduce(DataFrame.unionByName, [null_counts(tables[t], t, cs) for t, cs in by_table.items()])


def orphan_key_violations(tables: dict[str, DataFrame], relations=RAW_RELATIONS) -> DataFrame:
    parts = []
    for child, col, parent, field in relations:
        first = tables[child].columns[0]
        orphans = check_relationship(tables[child].select(first, col) if first != col else tables[child].select(col),
                                     col, tables[parent], field)
        parts.append(
            orphans.select(
                F.lit(f"{child}.{col}").alias("relation"),
                F.col(first).cast("long").alias("row_id"),
                F.col(col).cast("long").alias("orphan_key"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def range_violations(stage_users: DataFrame, stage_order_items: DataFrame) -> DataFrame:
    """Staged ages outside 13-120 and sale prices outside 0-10000 (inclusive; NULL passes)."""
    ages = check_range(stage_users, "age", 13, 120).select(
        F.lit("stage_users").alias("table_name"), F.col("user_id").alias("row_id"),
        F.lit("age").alias("column_name"), F.col("age").cast("double").alias("value"),
    )
    prices = check_range(stage_order_items, "sale_price", 0, 10000).select(
        F.lit("stage_order_items").alias("table_name"), F.col("order_item_id").alias("row_id"),
        F.lit("sale_price").alias("column_name"), F.col("sale_price").cast("double").alias("value"),
    )
    return ages.unionByName(prices)


def data_quality_issue_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Records behind the headline issues: age outliers, duplicate e-mails, referential gaps."""
    users = tables["shop_users"]
    age_outliers = users.agg(F.count_if((F.col("age") < 13) | (F.col("age") > 120)).alias("n")).select(
        F.lit("age_outliers").alias("issue"), F.col("n").alias("affected_records")
    )
    dup = check_unique(users, "email").agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("n"))
    duplicate_emails = dup.select(F.lit("duplicate_emails").alias("issue"), F.col("n").alias("affected_records"))
    items = tables["shop_order_items"].select("order_id", "product_id", "user_id")

    def keys(t, c, alias):
        return tables[t].select(F.col(c).alias(alias), F.lit(True).alias(f"_{alias}_found")).where(
            F.col(alias).isNotNull()).dropDuplicates([alias])

    marked = (
        items.join(keys("shop_orders", "order_id", "order_id"), "order_id", "left")
        .join(keys("shop_products", "id", "product_id"), "product_id", "left")
        .join(keys("shop_users", "id", "user_id"), "user_id", "left")
    )
    gap = (
        (F.col("order_id").isNotNull() & F.col("_order_id_found").isNull())
        | (F.col("product_id").isNotNull() & F.col("_product_id_found").isNull())
        | (F.col("user_id").isNotNull() & F.col("_user_id_found").isNull())
    )
    gaps = marked.agg(F.count_if(gap).alias("n")).select(
        F.lit("referential_gaps").alias("issue"), F.col("n").alias("affected_records")
    )
    return age_outliers.unionByName(duplicate_emails).unionByName(gaps)


# ------------------------------------------------------------------ declared test suite


@dataclass(frozen=True)
class DataTest:
    """A test of one column: ``unique``, ``not_null``, ``relationships`` or ``accepted_range``.

    Only rows for which ``where`` holds are tested. Failures above ``warn_above`` give a warning, and above
    ``error_above`` an error, unless the severity is ``warn``.
    """

    table: str
    column: str
    kind: str
    severity: str = "error"
    parent: tuple[str, str] | None = None
    low: float | None = None
    high: float | None = None
    where: str | None = None
    warn_above: int = 0
    error_above: int = 0

    @property
    def by_row(self) -> bool:
        """Whether a row fails by itself, so that failures can be counted while the rows pass by."""
        return self.kind in ("not_null", "accepted_range")

    def tested(self) -> Column:
        return flag(F.expr(self.where)) if self.where else F.lit(True)

    def failed(self) -> Column:
        """The condition under which a row fails a test by row."""
        c = F.col(self.column)
        return flag(c.isNull() if self.kind == "not_null" else ~c.between(self.low, self.high))

    def status(self, failures: int) -> str:
        if self.severity == "error" and failures > self.error_above:
            return "error"
        return "warn" if failures > self.warn_above else "pass"


DECLARED_TESTS = [
    DataTest("shop_users", "id", "unique"),
    DataTest("shop_users", "id", "not_null"),
    DataTest("shop_users", "email", "unique", "warn"),
    DataTest("shop_users", "email", "not_null"),
    DataTest("shop_users", "created_at", "not_null"),
    DataTest("shop_orders", "order_id", "unique"),
    DataTest("shop_orders", "order_id", "not_null"),
    DataTest("shop_orders", "user_id", "not_null"),
    DataTest("shop_orders", "user_id", "relationships", parent=("shop_users", "id")),
    DataTest("shop_order_items", "id", "unique"),
    DataTest("shop_order_items", "id", "not_null"),
    DataTest("shop_order_items", "order_id", "not_null"),
    DataTest("shop_order_items", "order_id", "relationships", parent=("shop_orders", "order_id")),
    DataTest("shop_products", "id", "unique"),
    DataTest("shop_products", "id", "not_null"),
    DataTest("stage_users", "user_id", "unique"),
    DataTest("stage_users", "user_id", "not_null"),
    DataTest("stage_users", "email", "not_null"),
    DataTest("stage_users", "age", "accepted_range", "warn", low=13, high=120),
    DataTest("stage_orders", "order_id", "unique"),
    DataTest("stage_orders", "order_id", "not_null"),
    DataTest("stage_orders", "user_id", "not_null"),
    DataTest("stage_orders", "order_date", "not_null"),
    DataTest("stage_orders", "user_id", "relationships", "warn", parent=("stage_users", "user_id")),
    DataTest("stage_order_items", "order_item_id", "unique"),
    DataTest("stage_order_items", "order_item_id", "not_null"),
    DataTest("stage_order_items", "sale_price", "not_null"),
    DataTest("stage_order_items", "sale_price", "accepted_range", low=0, high=10000),
    DataTest("stage_products", "product_id", "unique"),
    DataTest("stage_products", "product_id", "not_null"),
    DataTest("dim_users", "user_id", "unique"),
    DataTest("dim_users", "user_id", "not_null"),
    DataTest("dim_users", "email", "unique", "warn"),
    DataTest("dim_users", "lifetime_value", "not_null"),
    DataTest("dim_products", "product_id", "unique"),
    DataTest("dim_products", "product_id", "not_null"),
    DataTest("dim_products", "product_name", "not_null"),
    DataTest("fct_orders", "order_id", "unique"),
    DataTest("fct_orders", "order_id", "not_null"),
    DataTest("fct_orders", "user_id", "not_null"),
    DataTest("fct_orders", "user_id", "relationships", "warn", parent=("dim_users", "user_id")),
]


def row_metrics(tests: Sequence[DataTest]) -> list[Column]:
    """Rows tested and failures of each test by row, to be observed while a table is written."""
    return [
        F.count_if(condition).alias(f"{name}_{i}")
        for i, t in enumerate(tests)
        for name, condition in (("tested", t.tested()), ("failures", t.tested() & t.failed()))
    ]


def _entries(df: DataFrame, table: str, tests: Sequence[DataTest]) -> DataFrame | None:
    """What one table tells about the tests: (test, key, rows, failures, parents), several entries from one scan."""

    def entry(number, condition, key=None, rows=1, failures=None, parents=0):
        key = F.lit(None) if key is None else F.col(key)
        return F.when(condition, F.struct(
            F.lit(number).alias("test"), key.cast("string").alias("key"), F.lit(rows).alias("rows"),
            F.lit(0).alias("failures") if failures is None else failures.cast("int").alias("failures"), F.lit(parents).alias("parents")))

    entries = []
    for i, t in enumerate(tests):
        if t.table == table:
            entries.append(entry(i, t.tested(), failures=t.failed()) if t.by_row else entry(i, t.tested(), t.column))
        if t.parent and t.parent[0] == table:
            entries.append(entry(i, F.col(t.parent[1]).isNotNull(), t.parent[1], rows=0, parents=1))
    return df.select(F.inline(F.array_compact(F.array(*entries)))) if entries else None


def count_failures(tables: dict[str, DataFrame], tests: Sequence[DataTest]) -> list[tuple[int, int]]:
    """(rows tested, failures) of each test, in one job that reads every table once.

    Tests by row add up in their own tasks; keys of unique and relationship tests meet in a single aggregation. A
    unique test fails once for each repeated value that isn't NULL, the others once for each row.
    """
    parts = [_entries(df, name, tests) for name, df in tables.items()]
    parts = [p for p in parts if p is not None]
    if not parts:
        return []
    keys = reduce(DataFrame.unionByName, parts).groupBy("test", "key").agg(
        F.sum("rows").alias("rows"), F.sum("failures").alias("failures"), F.sum("parents").alias("parents"))
    unique = F.col("test").isin([i for i, t in enumerate(tests) if t.kind == "unique"])
    related = F.col("test").isin([i for i, t in enumerate(tests) if t.kind == "relationships"])
    known = F.col("key").isNotNull()
    failures = F.when(unique, (known & (F.col("rows") > 1)).cast("long")).when(
        related, F.when(known & (F.col("parents") == 0), F.col("rows")).otherwise(0)).otherwise(F.col("failures"))
    # one row per test reaches the driver; a test that no row passes has none
    found = {r.test: (r.rows, r.failures) for r in keys.groupBy("test").agg(F.sum("rows").alias("rows"), F.sum(failures).alias("failures")).collect()}
    return [found.get(i, (0, 0)) for i in range(len(tests))]


def failing_rows(tables: dict[str, DataFrame], test: DataTest) -> DataFrame:
    """The rows behind a test's failures; of a repeated value, all rows that hold it."""
    rows = tables[test.table].where(test.tested())
    if test.by_row:
        return rows.where(test.failed())
    if test.kind == "unique":
        return rows.join(check_unique(rows, test.column), test.column, "left_semi")
    return check_relationship(rows, test.column, tables[test.parent[0]], test.parent[1])


def source_freshness(
    tables: dict[str, DataFrame],
    names=("shop_users", "shop_orders", "shop_order_items", "web_events"),
    loaded_at: str = "created_at",
    cfg: RunConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Age of each table's newest row in whole hours: error above 168, warn above 24, else pass."""
    parts = [
        tables[n].agg(F.max(loaded_at).alias("newest_at")).select(F.lit(n).alias("table_name"), "newest_at")
        for n in names
    ]
    ages = reduce(DataFrame.unionByName, parts).withColumn(
        "age_hours", elapsed_hours(F.col("newest_at"), F.lit(cfg.as_of))
    )
    age = F.col("age_hours")
    return ages.withColumn(
        "status",
        ladder(
            [
                (age.isNull(), "error"),
                (age > cfg.freshness_error_hours, "error"),
                (age > cfg.freshness_warn_hours, "warn"),
            ],
            "pass",
        ),
    )


def revenue_reconciliation(
    fct_orders: DataFrame, items: DataFrame, orders: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """One row when model revenue strays from raw completed-line revenue by more than ``tolerance``.

    Both totals come from one aggregate over a union of the two sides, so no join of
    the two results is needed. When source revenue is 0 or NULL the row appears if
    the totals differ (NULL-safely), with a NULL variance.
    """
    complete = orders.where(F.col("status") == "Complete").select("order_id").distinct()
    source = items.join(complete, "order_id").select(
        F.col("sale_price").alias("_src"), F.lit(None).cast("double").alias("_model")
    )
    model = fct_orders.where(F.col("order_status") == "Complete").select(
        F.lit(None).cast("double").alias("_src"), F.col("order_total").alias("_model")
    )
    totals = source.unionByName(model).agg(
        money_sum(F.col("_src")).alias("source_revenue"), money_sum(F.col("_model")).alias("model_revenue")
    )
    src, mdl = F.col("source_revenue"), F.col("model_revenue")
    variance = F.try_divide(F.abs(src - mdl), F.nullif(src, F.lit(0.0)))
    undefined = src.isNull() | (src == 0)
    return totals.withColumn("variance_pct", variance).where(
        F.when(undefined, ~src.eqNullSafe(mdl)).otherwise(F.col("variance_pct") > tolerance)
    )
