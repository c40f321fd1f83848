"""A stored table's journal: what its current run has decided and done, so that a run that stops can be repeated.

Entries are small numbered files in a hidden folder of the table. Each is written once and never changed, and carries
what the run noted before. Replacing the whole table removes its journal too.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

FOLDER = "_journal"


def _store(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that names a file in it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _entries(spark: SparkSession, table: str) -> list[str]:
    files, named = _store(spark, table)
    folder = named(table, FOLDER)
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def unfinished(spark: SparkSession, table: str) -> dict:
    """What the table's last run noted, if it has not ended; otherwise nothing.

    An entry that was cut off while it was written doesn't count: whatever it announces had not begun.
    """
    files, named = _store(spark, table)
    for name in reversed(_entries(spark, table)):
        stream = files.open(named(f"{table}/{FOLDER}", name))
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        try:
            entry = json.loads(text)
        except ValueError:
            continue
        return {} if entry.get("ended") else entry
    return {}


def note(spark: SparkSession, table: str, **facts) -> None:
    """Add ``facts`` to what the current run has noted. ``ended=True`` ends it."""
    entry = unfinished(spark, table) | facts
    last = _entries(spark, table)
    number = int(last[-1].split(".")[0]) + 1 if last else 1
    files, named = _store(spark, table)
    stream = files.create(named(f"{table}/{FOLDER}", f"{number:010d}.json"), False)
    stream.write(bytearray(json.dumps(entry), "utf-8"))
    stream.close()
