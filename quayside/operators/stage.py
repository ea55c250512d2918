"""The stage: each yearly file's latest edition.

A yearly file can be published more than once; only its latest edition is
current.  The stage keeps, for each ``file_year``, the rows whose
``published_at`` is the latest for that year, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_editions(feed: DataFrame) -> DataFrame:
    """One row per file_year with the publication time of its latest edition.

    The result has one row per yearly file, so its size is bounded by the
    number of years the feed covers whatever the data volume."""
    return feed.groupBy("file_year").agg(F.max("published_at").alias("latest_published_at"))


def stage(feed: DataFrame) -> DataFrame:
    """Rows of each file_year's latest edition, in the feed's columns.

    A partial aggregate finds the editions (two columns read), and a broadcast
    semi join keeps the matching rows, so the feed itself is never shuffled."""
    latest = F.broadcast(latest_editions(feed))
    return feed.join(
        latest,
        (feed["file_year"] == latest["file_year"])
        & (feed["published_at"] == latest["latest_published_at"]),
        "left_semi",
    )


def editions(feed: DataFrame) -> DataFrame:
    """Every edition: file_year, published_at and its order within the year (1 = first).

    One row per publication, a handful per year."""
    eds = feed.select("file_year", "published_at").distinct()
    w = Window.partitionBy("file_year").orderBy("published_at")
    return eds.withColumn("edition", F.row_number().over(w)).withColumn(
        "editions", F.count(F.lit(1)).over(Window.partitionBy("file_year"))
    )
