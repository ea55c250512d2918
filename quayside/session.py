"""Session settings and storage locations the jobs rely on.

The caller owns the SparkSession.  Jobs only adjust runtime SQL settings that
their results depend on (UTC wall clock) or that keep large plans healthy
(adaptive execution, skew splitting), and read storage roots from the session.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

LAKE_CONF = "spark.quayside.lake"


def configure(spark: SparkSession) -> SparkSession:
    """Pin timestamps to UTC and keep adaptive execution with skew splitting on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def lake_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder for tables the jobs write.

    An explicit ``root`` wins; otherwise ``spark.quayside.lake``, otherwise the
    session's SQL warehouse folder, which a cluster points at shared storage."""
    if root:
        return root.rstrip("/")
    return (spark.conf.get(LAKE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the session names none is one set, under the lake root, which
    is shared storage as well."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = f"{lake_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for intermediate tables that cut lineage."""
    return f"{checkpoint_root(spark)}/quayside-work/{purpose}/run-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A fresh folder under the lake for one run of a job that must not share state."""
    return f"{lake_root(spark, root)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def tables_root(spark: SparkSession, folder: str) -> str:
    """Folder under the lake for the tables made from the feeds in ``folder``.

    It stays the same from run to run; feeds in other folders, also in those of
    the same name, have tables of their own."""
    folder = folder.rstrip("/")
    return f"{lake_root(spark)}/quayside/{folder.rsplit('/', 1)[-1]}-{hashlib.sha1(folder.encode()).hexdigest()[:8]}"
