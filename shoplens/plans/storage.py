"""Stored tables on plain Parquet: partition-wise upserts and whole-table replacement.

Parquet has no ``MERGE``; an upsert instead rewrites only the partitions it touches. Their new content is staged in
the run's own folder first, noted in the table's journal, and then written over the target. If that stops midway,
the next run writes the staged content again before it does anything else.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.maintenance import assert_unique_keys
from shoplens.plans import journal
from shoplens.sources import partitioned_write

#: Hidden folder of a table with the partitions in which each key was ever stored.
KEY_PLACES = "_keys"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def write_table(
    df: DataFrame,
    path: str,
    partition_col: str | None = None,
    sort_by: tuple[str, ...] = (),
    observe: Observation | None = None,
    metrics: Sequence[Column] = (),
) -> DataFrame:
    """Replace the whole table at ``path`` and return it as stored. ``metrics`` are counted on the way by ``observe``."""
    if partition_col:
        partitioned_write(df, path, partition_col, sort_by, observe=observe, metrics=metrics)
        # without rows there are no files to take the columns from
        return df.sparkSession.read.schema(df.select(*[c for c in df.columns if c != partition_col], partition_col).schema).parquet(path)
    else:
        (df.observe(observe, *metrics) if observe else df).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def key_places(spark: SparkSession, path: str, batch: DataFrame, key: str, partition_col: str) -> DataFrame:
    """(key, partition) for every partition that may hold a key of ``batch``.

    The places are kept sorted by key, so a batch of neighbouring keys, as recent orders are, reads a small part of
    them and nothing of the table. They are collected from the table once, when it gets its first upsert.
    """
    places = os.path.join(path, KEY_PLACES)
    if not table_exists(spark, places):
        stored = spark.read.parquet(path).select(key, F.col(partition_col).alias("place"))
        stored.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(places)
    least, most = batch.agg(F.min(key), F.max(key)).first()
    near = spark.read.parquet(places).where(F.col(key).between(F.lit(least), F.lit(most)))
    return near.join(batch.select(key), key, "left_semi")


def finish_upsert(spark: SparkSession, path: str, partition_col: str) -> None:
    """Write the partitions that an earlier upsert of this table has staged, if it stopped before its end."""
    staged = journal.unfinished(spark, path).get("staged")
    if staged:
        _publish(spark, path, partition_col, **staged)
        journal.note(spark, path, staged=None)


def _publish(spark: SparkSession, path: str, partition_col: str, folder: str, emptied: list[str], sort_by: list[str]) -> None:
    """Replace the staged partitions, and those left without rows by an empty file."""
    staged = spark.read.parquet(folder)
    partitioned_write(staged, path, partition_col, tuple(sort_by), "replace_partitions")
    nothing = spark.createDataFrame([], staged.drop(partition_col).schema)
    for value in emptied:
        nothing.write.mode("overwrite").parquet(os.path.join(path, f"{partition_col}={value}"))


def upsert_partitions(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    partition_col: str,
    staging: str,
    sort_by: tuple[str, ...] = (),
    check_keys: bool = True,
    remove: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``batch`` by ``key`` into the partitioned table at ``path``; keys in ``remove`` lose their rows.

    Touched are the partitions of the batch rows and those where their keys were stored before. Their new content is
    the stored rows without the batch keys, and the batch. ``batch`` is read several times, so it should come from
    storage. Rerunning with the same batch leaves the same table, also after a failure at any point; ``staging`` must
    be a new folder and is needed until the upsert has ended. ``check_keys=False`` skips the check for repeated keys
    where they are unique by construction.
    """
    finish_upsert(spark, path, partition_col)
    if check_keys:
        assert_unique_keys(batch, key)
    target = spark.read.parquet(path)
    batch = batch.select(*target.columns)
    keys = batch.select(key) if remove is None else batch.select(key).unionByName(remove.select(key))
    places = key_places(spark, path, keys, key, partition_col).select(key, "place")
    new_places = batch.select(key, F.col(partition_col).alias("place"))
    # bounded by the number of dates: one row per partition value, true where the batch has rows
    seen = new_places.select("place", F.lit(True).alias("filled")).unionByName(places.select("place", F.lit(False).alias("filled")))
    touched = seen.groupBy("place").agg(F.bool_or("filled")).collect()
    if touched:
        kept = target.where(F.col(partition_col).isin([r[0] for r in touched])).join(keys, key, "left_anti")
        partitioned_write(kept.unionByName(batch), staging, partition_col, sort_by)
        only_left = [r[0] for r in touched if not r[1]]
        if only_left:
            staged = spark.read.parquet(staging).where(F.col(partition_col).isin(only_left)).select(partition_col)
            only_left = sorted(set(only_left) - {r[0] for r in staged.distinct().collect()})
        # places first: if the run stops now, they only name partitions too many
        new_places.join(places, [key, "place"], "left_anti").sortWithinPartitions(key).write.mode("append").parquet(os.path.join(path, KEY_PLACES))
        staged = {"folder": staging, "emptied": [str(v) for v in only_left], "sort_by": list(sort_by)}
        journal.note(spark, path, staged=staged)
        _publish(spark, path, partition_col, **staged)
    journal.note(spark, path, ended=True)
    return spark.read.schema(target.schema).parquet(path)


def replace_table(spark: SparkSession, path: str, df: DataFrame, staging: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (which may read ``path``), staging it first."""
    df.write.mode("overwrite").parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
