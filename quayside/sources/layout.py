"""Stored tables laid out for the joins and filters that read them most.

``store_by_key`` writes a table in buckets by its join key.  Tables with equally
many buckets are joined on that key without moving a row, however often that
happens.  ``store_by_year`` writes one folder per year, so that a job on chosen years
opens only theirs.  Both publish the table as ``quayside.sources.published`` does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sources.published import _file_system, current_run, new_run, publish

#: Marker beside the files of a bucketed table; its name ends in the key and the number of buckets.
BUCKETS = "_buckets"


def _define(spark: SparkSession, run: str, schema: T.StructType, key: str, buckets: int) -> str:
    """Name under which the session's catalog knows a bucketed folder; Spark keeps buckets for named tables only."""
    name = "quayside_" + run.rsplit("/", 1)[1].replace("-", "_")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    place = run.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'")
    return name


def store_by_key(df: DataFrame, table: str, key: str, buckets: int | None = None) -> str:
    """Replace ``table`` by ``df`` in buckets by ``key`` and return its folder.

    ``buckets`` is by default the session's number of shuffle partitions; tables that are
    joined need the same number.  A key with very many rows is written by several tasks."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = new_run(table)
    df.hint("rebalance", F.col(key)).write.insertInto(_define(spark, run, df.schema, key, buckets))
    fs, marker = _file_system(spark, f"{run}/{BUCKETS}.{key}.{buckets}")
    fs.create(marker, False).close()
    return publish(spark, run)


def _bucket_sizes(spark: SparkSession, run: str) -> tuple[str, int, dict[int, int]]:
    """Key, number of buckets and bytes in each bucket that has files."""
    fs, folder = _file_system(spark, run)
    key, buckets, sizes = "", 0, {}
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith(BUCKETS):
            _, key, count = name.split(".")
            buckets = int(count)
        elif found := re.search(r"_(\d+)(?:\.c\d+)?\.", name):
            sizes[int(found[1])] = sizes.get(int(found[1]), 0) + status.getLen()
    return key, buckets, sizes


def _has_hot_bucket(spark: SparkSession, sizes: dict[int, int]) -> bool:
    """Whether one bucket is as large as what adaptive execution would split in a shuffled join."""
    factor = float(spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor"))
    least = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"))
    return bool(sizes) and max(sizes.values()) > max(least, factor * median(sizes.values()))


def read_by_key(spark: SparkSession, tables: Mapping[str, T.StructType]) -> list[DataFrame]:
    """Current contents of tables written by ``store_by_key``, by place and schema, to be joined on their key.

    The join needs no shuffle.  Only where a bucket of one table is so large that its task
    would hold up the join are all of them read as plain files: Spark then
    shuffles them and splits the hot key."""
    runs = [current_run(spark, t) for t in tables]
    if None in runs:
        raise FileNotFoundError(f"no published contents of {list(tables)[runs.index(None)]}")
    layouts = [_bucket_sizes(spark, run) for run in runs]
    if any(_has_hot_bucket(spark, sizes) for _, _, sizes in layouts):
        return [spark.read.schema(schema).parquet(run) for run, schema in zip(runs, tables.values())]
    return [spark.table(_define(spark, run, schema, key, buckets))
            for run, schema, (key, buckets, _) in zip(runs, tables.values(), layouts)]


def store_by_year(df: DataFrame, table: str, year: str) -> str:
    """Replace ``table`` by ``df`` with a folder for each value of the column ``year`` and return its folder.

    Rows without a year have a folder of their own.  A year with very many rows is written by several tasks."""
    run = new_run(table)
    df.hint("rebalance", F.col(year)).write.partitionBy(year).parquet(run)
    return publish(df.sparkSession, run)


def read_years(spark: SparkSession, table: str, schema: T.StructType, year: str, years: Iterable[int] | None = None) -> DataFrame:
    """Rows of the given years (default: all rows) of a table written by ``store_by_year``, with the columns of ``schema``."""
    run = current_run(spark, table)
    if run is None:
        raise FileNotFoundError(f"no published contents of {table}")
    rows = spark.read.schema(schema).parquet(run).select(*schema.fieldNames())
    return rows if years is None else rows.where(F.col(year).isin(*years))
