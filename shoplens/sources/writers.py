"""Writing model outputs: whole-table replacement and date-partitioned facts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local-mode session has none (as in tests), a fresh folder is created
    and registered as the checkpoint folder. A cluster session without one is an
    error: a machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run's stored tables, below the shared storage root."""
    return os.path.join(storage_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def partitioned_write(
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_by: tuple[str, ...] = (),
    mode: str = "overwrite",
    observe: Observation | None = None,
    metrics: Sequence[Column] = (),
) -> None:
    """Write ``df`` partitioned by ``partition_col``, rows sorted inside each file by ``sort_by``.

    The rows of a partition value meet in one task, unless they are too many for it: then adaptive execution
    splits them by size, and it joins small values into one task. No sampling run is needed. Sorting keeps the
    Parquet statistics of ``sort_by`` tight. In mode ``overwrite`` the whole table is replaced; ``replace_partitions``
    replaces only the values that ``df`` has. ``metrics`` are counted on the way by ``observe``.
    """
    rows = df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *sort_by)
    if observe:
        rows = rows.observe(observe, *metrics)
    writer = rows.write.mode("overwrite")
    if mode == "replace_partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
