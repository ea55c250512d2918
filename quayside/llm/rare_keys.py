"""Sums over keyed values for rows that hold lists of keys, such as the rare words of a text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import work_folder


def add_rare(spark: SparkSession, rows: DataFrame, values: DataFrame) -> DataFrame:
    """``rows`` with ``_more`` and ``_sum``: how many of the keys in ``_rare`` have a value, and the sum of their values.

    ``values`` has one row per ``key`` with its ``value``.  Keys without a value count as nothing."""
    folder = work_folder(spark, "rare-keys")
    rows.write.parquet(folder)
    # The ids are those of stored rows, so a task that runs again gives the same.
    stored = spark.read.schema(rows.schema).parquet(folder).withColumn("_id", F.monotonically_increasing_id())
    sums = (
        stored.select("_id", F.explode("_rare").alias("key")).join(values, "key")
        .groupBy("_id").agg(F.count("*").alias("_more"), F.sum("value").alias("_sum"))
    )
    return stored.drop("_rare").join(sums, "_id", "left").drop("_id").fillna({"_more": 0, "_sum": 0.0})
