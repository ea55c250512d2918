"""Published tables: readers find one complete version, and a rerun replaces it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quayside import runs
from quayside.session import tables_root
from quayside.sources import published as P
from quayside.sources.sinks import read_snapshots
from tests.conftest import data_dir, rows_of


def test_readers_see_only_published_contents(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    with pytest.raises(FileNotFoundError):
        P.read_current(spark, table)
    first = P.replace_table(spark.range(3), table)
    unfinished = P.new_run(table)
    spark.range(9).write.parquet(unfinished)
    assert P.read_current(spark, table).count() == 3
    P.publish(spark, unfinished)
    assert P.read_current(spark, table).count() == 9
    assert first.count() == 3  # a reader of the earlier contents keeps them
    for n in range(10):
        P.replace_table(spark.range(n), table)
    assert P.read_current(spark, table).count() == 9


def test_jobs_replace_their_tables_on_a_rerun(spark):
    folder, day = data_dir("sf0.001"), dt.date(2024, 2, 5)
    root = tables_root(spark, folder)
    report = [rows_of(runs.wait_report(spark, folder, day)) for _ in range(2)]
    runs.wait_report(spark, folder, day + dt.timedelta(days=1))
    kept = read_snapshots(spark, f"{root}/analytics/tempo_espera").where("year = 2024")
    assert report[0] == report[1] == rows_of(kept.where("day = 5").drop("year", "month", "day"))
    assert {r["day"] for r in kept.select("day").distinct().collect()} == {5, 6}

    for job, tables in ((runs.stage_load, ["stage/atracacao", "stage/carga"]),
                        (runs.warehouse_build, ["dw/dim_porto", "dw/cargas_fato"]),
                        (runs.call_upsert, ["current_calls"])):
        first = rows_of(job(spark, folder))
        before = [(P.current_run(spark, f"{root}/{t}"), rows_of(P.read_current(spark, f"{root}/{t}"))) for t in tables]
        assert rows_of(job(spark, folder)) == first
        for t, (run, rows) in zip(tables, before):
            assert P.current_run(spark, f"{root}/{t}") != run and rows_of(P.read_current(spark, f"{root}/{t}")) == rows


def test_a_second_intake_finds_nothing_pending(spark):
    folder = data_dir("odd")
    first = runs.archive_intake(spark, folder)
    statuses = {r["status"] for r in first.collect()}
    assert "loaded" in statuses
    again = runs.archive_intake(spark, folder)
    assert again.where(F.col("status") != "failed").count() == 0
