"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "shop_users", "shop_orders", "shop_order_items", "shop_products", "product_extracts", "web_events",
    "segment_rules", "category_tree",
)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(location, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((x is None, "" if x is None else (str(x) if not isinstance(x, (int, float)) else x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "year") and hasattr(b, "year"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty list when equal)."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    ref = con.execute(sql).fetchdf()
    missing = [c for c in columns if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    want = rows_of(ref.to_dict("records"), columns)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            bad = [(c, a, b) for c, a, b in zip(columns, g, w) if not _close(a, b)]
            problems.append(f"row differs: {bad[:4]}")
            if len(problems) >= limit:
                break
    return problems
