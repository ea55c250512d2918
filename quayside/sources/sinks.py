"""Writing tables: schema conformance, counted writes and dated snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sources.published import current_runs, new_run, publish


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared columns, in order and with their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_counted(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    extra_counts: dict[str, object] | None = None,
) -> dict[str, int]:
    """Write ``df`` as Parquet and return the rows written, counted during the write.

    The count rides along the write as an observed metric, so the table is not
    read again.  ``extra_counts`` adds named conditional counts (Column
    conditions) observed in the same pass."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    for name, cond in (extra_counts or {}).items():
        metrics.append(F.count_if(cond).alias(name))
    obs = Observation()
    writer = df.observe(obs, *metrics).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return {k: int(v) for k, v in obs.get.items()}


def snapshot_path(root: str, run_date: dt.date) -> str:
    """Leaf folder of a dated snapshot: year=Y/month=M/day=D, not zero-padded."""
    return f"{root.rstrip('/')}/year={run_date.year}/month={run_date.month}/day={run_date.day}"


def write_snapshot(df: DataFrame, root: str, run_date: dt.date, files: int | None = 1) -> str:
    """Write ``df`` as the snapshot of ``run_date``, replacing only that day's, and return its folder.

    Each day's folder is a published table, so a rerun replaces the day in one
    step, also when it has no rows, and leaves other days as they are.  Reports
    are small, so one file per day is the default."""
    run = new_run(snapshot_path(root, run_date))
    out = df.coalesce(files) if files else df
    out.write.parquet(run)
    return publish(df.sparkSession, run)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The current snapshot of every day under ``root``, with year, month and day as int partition columns."""
    days = current_runs(spark, f"{root.rstrip('/')}/year=*/month=*/day=*")
    if not days:
        raise FileNotFoundError(f"no snapshots under {root}")
    return spark.read.option("basePath", root).parquet(*days.values())


def run_together(actions: dict[str, Callable[[], object]], max_parallel: int = 8) -> dict[str, object]:
    """Run independent Spark actions (such as table writes) as concurrent jobs.

    Jobs submitted from several threads share the executors, so small writes
    that cannot fill the cluster on their own overlap instead of queueing.
    Results come back by name; the first failure is raised."""
    if len(actions) <= 1:
        return {name: fn() for name, fn in actions.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}
