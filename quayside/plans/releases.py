"""The whole warehouse as one release per publication of yearly files.

A release holds the two stage and six warehouse tables as they follow from the rows
published by its moment.  All eight are written before the release is published, so
readers always see one complete release, a failed build changes nothing, and building
a release again replaces only that one.  Earlier releases stay readable.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.normalize import normalize_berthing, normalize_cargo
from quayside.operators.stage import stage
from quayside.plans.views import STAGE_TABLES
from quayside.plans.warehouse import WAREHOUSE_TABLES, warehouse_frames
from quayside.schemas import ATRACACAO, CARGA, DECLARED
from quayside.sources.published import current_run, current_runs, new_run, publish
from quayside.sources.sinks import conform, run_together, write_counted

RELEASE_TABLES = (*STAGE_TABLES, *WAREHOUSE_TABLES)


def publications(*feeds: DataFrame) -> list[tuple[dt.datetime, str]]:
    """The moments at which any of the feeds published a file, in order, each with its release's name: a handful."""
    moments = feeds[0].select("published_at")
    for feed in feeds[1:]:
        moments = moments.union(feed.select("published_at"))
    name = F.date_format("published_at", "yyyy-MM-dd'T'HHmmss.SSSSSS").alias("name")
    return [tuple(r) for r in moments.distinct().select("published_at", name).orderBy("published_at").collect()]


def build_release(spark: SparkSession, calls_feed: DataFrame, cargo_feed: DataFrame, root: str,
                  published_at: dt.datetime, name: str) -> dict[str, int]:
    """Write and publish the release of one publication; return the rows of every table."""
    run = new_run(f"{root.rstrip('/')}/release={name}")
    then = lambda feed: stage(feed.where(F.col("published_at") <= F.lit(published_at)))

    def write(frames: dict[str, DataFrame]) -> dict[str, int]:
        return run_together({t: (lambda df=df, t=t: write_counted(df, f"{run}/{t}")["rows"]) for t, df in frames.items()})

    rows = write({"atracacao": conform(normalize_berthing(then(calls_feed)), ATRACACAO),
                  "carga": conform(normalize_cargo(then(cargo_feed)), CARGA)})
    calls, cargo = (spark.read.schema(DECLARED[t]).parquet(f"{run}/{t}") for t in STAGE_TABLES)
    rows |= write(warehouse_frames(calls, cargo))
    publish(spark, run)
    return rows


def read_release(spark: SparkSession, root: str, name: str | None = None) -> dict[str, DataFrame]:
    """The tables of a release by name, by default of the latest one."""
    root = root.rstrip("/")
    run = current_run(spark, f"{root}/release={name}") if name else max(current_runs(spark, f"{root}/release=*").items(), default=(None,) * 2)[1]
    if run is None:
        raise FileNotFoundError(f"no release {name or ''} under {root}")
    return {t: spark.read.schema(DECLARED[t]).parquet(f"{run}/{t}") for t in RELEASE_TABLES}


def row_changes(releases: list[DataFrame]) -> list[tuple[int, int]]:
    """How many rows each release of a table gained and lost against the one before, the first against an empty table.

    Rows are compared over all columns, NULL equal to NULL, and counted with repeats.
    They are told apart by 128 bits of fingerprint, so that only these are shuffled,
    once for each release that has the row."""
    def marked(df: DataFrame, release: int) -> DataFrame:
        # A fingerprint passes over NULLs, so it also takes in where they are.
        values = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
        return df.select(*[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)], F.lit(release).alias("release"))

    rows = reduce(DataFrame.unionByName, [marked(df, i) for i, df in enumerate(releases)])
    held = [F.count_if(F.col("release") == i).alias(f"n{i}") for i in range(len(releases))]
    gained = [F.col(f"n{i}") - (F.col(f"n{i - 1}") if i else 0) for i in range(len(releases))]
    sums = rows.groupBy("h1", "h2").agg(*held).agg(*[
        F.coalesce(F.sum(F.greatest(n * sign, F.lit(0))), F.lit(0)) for n in gained for sign in (1, -1)]).first()
    return list(zip(sums[::2], sums[1::2]))


def release_changes(spark: SparkSession, calls_feed: DataFrame, cargo_feed: DataFrame, root: str) -> DataFrame:
    """Build the release of every publication, oldest first, and report what each changed.

    One row per release and table: published_at, table_name, rows, added, removed."""
    moments = publications(calls_feed, cargo_feed)
    rows, tables = [], []
    for published_at, name in moments:
        rows.append(build_release(spark, calls_feed, cargo_feed, root, published_at, name))
        tables.append(read_release(spark, root, name))
    changes = run_together({t: (lambda t=t: row_changes([r[t] for r in tables])) for t in RELEASE_TABLES}) if moments else {}
    report = [(moment, t, rows[i][t], *changes[t][i]) for i, (moment, _) in enumerate(moments) for t in RELEASE_TABLES]
    return spark.createDataFrame(report, "published_at timestamp, table_name string, rows bigint, added bigint, removed bigint")
