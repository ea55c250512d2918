"""Builders of small feed tables for tests.

Every row built here is made up for the tests; none is real port data.
"""

from __future__ import annotations

import datetime as dt

from quayside.schemas import BERTHING_RAW, CARGO_RAW

PUBLISHED = dt.datetime(2024, 1, 31, 12, 0, tzinfo=dt.timezone.utc)


def call_row(**values) -> dict:
    """A berthing feed row: every raw column NULL unless given."""
    row = {c: None for c in BERTHING_RAW}
    row.update({"file_year": 2022, "published_at": PUBLISHED})
    row.update(values)
    return row


def cargo_row(**values) -> dict:
    """A cargo feed row: every raw column NULL unless given."""
    row = {c: None for c in CARGO_RAW}
    row.update({"file_year": 2022, "published_at": PUBLISHED})
    row.update(values)
    return row


def calls_df(spark, rows: list[dict]):
    from quayside.streaming.berthing import RAW_CALLS_SCHEMA

    return spark.createDataFrame([tuple(r[c] for c in RAW_CALLS_SCHEMA.fieldNames()) for r in rows],
                                 RAW_CALLS_SCHEMA)


def cargo_df(spark, rows: list[dict]):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in CARGO_RAW]
                          + [T.StructField("file_year", T.IntegerType()),
                             T.StructField("published_at", T.TimestampType())])
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)
