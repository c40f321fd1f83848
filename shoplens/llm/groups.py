"""Bring what is known of a group back to its rows, where one group may hold a large share of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large from this share of all rows on, so there are never more large groups than one over it.
LARGE_SHARE = 0.001


def attach(rows: DataFrame, groups: DataFrame, keys: list[str], size: str = "group_size") -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per value of ``keys`` and its rows' number in ``size``.

    Large groups are few by their definition and go to all tasks; their rows stay where they are. The others meet in
    a shuffle, in which no group is large. Keys must not be null.
    """
    least = groups.agg(F.sum(size) * LARGE_SHARE).scalar()
    large, others = groups.where(F.col(size) > least), groups.where(F.col(size) <= least)
    spread = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(large), keys).unionByName(spread.join(others, keys))
