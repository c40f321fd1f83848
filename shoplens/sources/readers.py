"""Readers for the raw tables: always with the declared schema, never inferred."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import RAW_TABLES, SOURCE_SCHEMAS


def table_path(location: str, name: str) -> str:
    """A table is stored as ``<location>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(location, f"{name}.parquet")


def path_kind(spark: SparkSession, path: str) -> str | None:
    """"folder", "file" or None, in whatever store the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(hadoop_path):
        return None
    return "folder" if store.getFileStatus(hadoop_path).isDirectory() else "file"


def use_utc(spark: SparkSession) -> None:
    """Calendar fields (hour, weekday, day, month) are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema; columns come back in declared order."""
    use_utc(spark)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(location, name))


def read_sources(spark: SparkSession, location: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_source(spark, location, name) for name in names}


def load_lookup(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Load a small lookup table typed as declared.

    ``segment_rules`` keeps its NULL ``min_value``; in ``category_tree`` an
    empty ``parent_category`` means a root and becomes NULL. Parquet and CSV
    (with a header row) are both accepted.
    """
    schema = SOURCE_SCHEMAS[name]
    csv_path = os.path.join(location, f"{name}.csv")
    if path_kind(spark, csv_path):
        df = spark.read.csv(csv_path, header=True, schema=schema)
    else:
        df = read_source(spark, location, name)
    if name == "category_tree":
        df = df.withColumn("parent_category", F.nullif(F.col("parent_category"), F.lit("")))
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def stored_schema(spark: SparkSession, location: str, name: str) -> T.StructType:
    """The schema written in the files' footers (no data is scanned)."""
    return spark.read.parquet(table_path(location, name)).schema


def validate_source_schemas(
    spark: SparkSession, location: str, names=RAW_TABLES, fail_on_mismatch: bool = False
) -> DataFrame:
    """Compare each raw table's stored columns with its declared schema.

    One row per declared column (ok, missing or type_mismatch) plus one per stored
    column that is not declared (unexpected). Only file footers are read; the report
    has one row per column, so building it on the driver is bounded by the schemas.
    """
    rows = []
    for name in names:
        declared = {f.name: _type_name(f.dataType) for f in SOURCE_SCHEMAS[name].fields}
        found = {f.name: _type_name(f.dataType) for f in stored_schema(spark, location, name).fields}
        for col, expected in declared.items():
            actual = found.get(col)
            status = "missing" if actual is None else ("ok" if actual == expected else "type_mismatch")
            rows.append((name, col, expected, actual, status))
        for col, actual in found.items():
            if col not in declared:
                rows.append((name, col, None, actual, "unexpected"))
    if fail_on_mismatch:
        bad = [r for r in rows if r[4] != "ok"]
        if bad:
            raise ValueError(f"source schema check failed: {bad}")
    schema = "table_name string, column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)
