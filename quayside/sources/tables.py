"""Reading the feed tables.

Each feed is a Parquet table named after it under one folder.  Reading is
lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("port_calls", "cargo_moves", "landed_archives", "intake_ledger")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def port_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Berthing feed: one row per record of a yearly file, all editions."""
    return read_table(spark, folder, "port_calls")


def cargo_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo feed: one row per cargo record of a yearly file, all editions."""
    return read_table(spark, folder, "cargo_moves")


def landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-zone objects as a ``binaryFile`` listing: path, modificationTime, length, content."""
    return read_table(spark, folder, "landed_archives")


def intake_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Archive versions loaded by earlier runs."""
    return read_table(spark, folder, "intake_ledger")
