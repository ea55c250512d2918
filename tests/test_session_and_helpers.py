"""Session settings, storage roots and concurrent actions."""

from __future__ import annotations

import pytest

from quayside.session import checkpoint_root, configure, lake_root, work_folder
from quayside.sources.sinks import run_together


def test_configure_pins_utc_and_adaptive_execution(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"


def test_roots_come_from_the_session(spark):
    assert lake_root(spark, "s3a://bucket/lake/") == "s3a://bucket/lake"
    assert lake_root(spark) == spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    spark.conf.set("spark.quayside.lake", "/shared/lake")
    try:
        assert lake_root(spark) == "/shared/lake"
    finally:
        spark.conf.unset("spark.quayside.lake")
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a.startswith(root) and a != b


def test_run_together_returns_by_name_and_raises_failures(spark):
    got = run_together({"a": lambda: spark.range(10).count(), "b": lambda: spark.range(5).count()})
    assert got == {"a": 10, "b": 5}

    def boom():
        raise ValueError("no such table")

    with pytest.raises(ValueError, match="no such table"):
        run_together({"ok": lambda: 1, "bad": boom})
