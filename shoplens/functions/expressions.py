"""Small Column builders used throughout the models.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is accumulated as a fixed-point decimal so that sums do not depend on
# partition order (a customer at 999.999999 vs 1000.0 would flip segment).
MONEY = "decimal(18,6)"


def flag(cond: Column) -> Column:
    """A two-valued flag: a NULL condition counts as false."""
    return F.coalesce(cond, F.lit(False))


def ladder(steps: Sequence[tuple[Column, object]], default: object) -> Column:
    """First-match-wins ``CASE WHEN``; a NULL condition falls through to ``default``."""
    expr = None
    for cond, label in steps:
        value = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero on its scaled value.

    ``round(x * 10^p) / 10^p`` rounds the binary value the way SQL engines
    that work on doubles do, where ``round(x, p)`` would first re-read the
    shortest decimal text of ``x`` (1.005 -> 1.01 instead of 1.0).
    """
    scale = float(10**places)
    return F.round(x * F.lit(scale)) / F.lit(scale)


def r2(x: Column) -> Column:
    return round_half_away(x, 2)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the divisor is 0 or NULL (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def money_sum(x: Column) -> Column:
    """Exact sum of a money column, returned as double; NULL values are skipped."""
    return F.sum(x.cast(MONEY)).cast("double")


def mean_money(x: Column) -> Column:
    """Mean of a money column: the exact total (as double) over the count of non-NULL values."""
    return F.try_divide(money_sum(x), F.count(x).cast("double"))


def elapsed_hours(start: Column, end: Column) -> Column:
    """Whole elapsed hours from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    return F.timestamp_diff("HOUR", start, end)


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)


def calendar_days(start_date: Column, end_date: Column) -> Column:
    """Calendar days between two dates (date boundaries crossed), as bigint."""
    return F.datediff(end_date, start_date).cast("long")


def blank(x: Column) -> Column:
    """NULL, empty, or only white space (tabs included, which ``trim`` would keep)."""
    return x.isNull() | x.rlike(r"^\s*$")
