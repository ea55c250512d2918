"""Tables that a rerun replaces while others read them.

Every run writes a table to a folder of its own, ``<table>/run-<id>``, and then
publishes it: an empty marker file in ``<table>/_current`` whose name holds a
running number and the run folder's name.  Creating a file is one step on every
file system Spark writes to, so readers see either the old contents or the new
ones, never a mixture, and jobs that write the same table at the same time only
compete for who is current.  Earlier runs' folders stay readable; removing them is
left to the storage's own retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_current"


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path as it takes it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, sorted; none if there are none."""
    fs, where = _file_system(spark, pattern)
    return sorted(s.getPath().toString() for s in (fs.globStatus(where) or []))


def new_run(table: str) -> str:
    """A fresh folder for one run's contents of ``table``; readers do not see it yet."""
    return f"{table.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, run: str) -> str:
    """Make a finished ``new_run`` folder its table's current contents."""
    table, name = run.rstrip("/").rsplit("/", 1)
    done = [_number(m) for m in matching(spark, f"{table}/{MARKERS}/*")]
    fs, marker = _file_system(spark, f"{table}/{MARKERS}/{max(done, default=0) + 1:010d}.{name}")
    fs.create(marker, False).close()
    return run


def _number(marker: str) -> int:
    return int(marker.rsplit("/", 1)[1].split(".")[0])


def current_run(spark: SparkSession, table: str) -> str | None:
    """Folder of the table's current contents, or None if nothing was published."""
    return current_runs(spark, table).get(table.rstrip("/").rsplit("/", 1)[1])


def current_runs(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Current folder of every table that matches a glob pattern, by the table's folder
    name (the part of its path from the pattern's first wildcard, if it has one)."""
    pattern = pattern.rstrip("/")
    depth = len(pattern[pattern.find("*"):].split("/")) if "*" in pattern else 1
    found = {}
    for marker in matching(spark, f"{pattern}/{MARKERS}/*"):
        table, _, name = marker.rsplit("/", 2)
        found["/".join(table.split("/")[-depth:])] = f"{table}/{name.split('.', 1)[1]}"
    return found


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The table's current contents; an error if nothing was published."""
    run = current_run(spark, table)
    if run is None:
        raise FileNotFoundError(f"no published contents of {table}")
    return spark.read.parquet(run)


def replace_table(df: DataFrame, table: str, write: Callable[[DataFrame, str], object] | None = None) -> DataFrame:
    """Write ``df`` as the table's new contents, publish them and read them back.

    ``write`` takes the DataFrame and the folder, by default as plain Parquet."""
    run = new_run(table)
    if write:
        write(df, run)
    else:
        df.write.parquet(run)
    publish(df.sparkSession, run)
    return df.sparkSession.read.parquet(run)
