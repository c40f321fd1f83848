"""Column-expression helpers shared by the models, plus the distributed ranking helper."""

from shoplens.functions.expressions import (
    blank,
    calendar_days,
    elapsed_days,
    elapsed_hours,
    flag,
    ladder,
    mean_money,
    money_sum,
    r2,
    round_half_away,
    safe_div,
)
from shoplens.functions.ranking import add_global_row_number, add_ntile, add_rankings

__all__ = [
    "add_global_row_number",
    "add_ntile",
    "add_rankings",
    "blank",
    "calendar_days",
    "elapsed_days",
    "elapsed_hours",
    "flag",
    "ladder",
    "mean_money",
    "money_sum",
    "r2",
    "round_half_away",
    "safe_div",
]
