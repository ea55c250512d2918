"""Physical plans: what runs where."""

from __future__ import annotations

import pytest

from quayside import runs
from quayside.operators import report as R
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = ["monthly_totals", "wait_report_by_port", "fact_cargo", "cargo_monthly_tonnage", "berth_overlaps",
        "vessel_turnaround", "column_quality_profile", "edition_changes", "port_monthly_traffic",
        "distinct_vessels_approx", "orphan_cargo", "join_location", "call_dedupe"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pairwise_joins(spark, name):
    plan = _plan(getattr(runs, name)(spark, data_dir("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, (name, operator)


def test_stage_is_a_broadcast_semi_join(spark):
    plan = _plan(runs.atracacao(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_report_aggregates_partially_with_hash_aggregates(spark):
    plan = _plan(R.wait_report(runs.atracacao(spark, data_dir("sf0.001"))))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "SortAggregate" not in plan


def test_feed_scans_read_only_the_columns_they_need(spark):
    df = R.wait_report(runs.atracacao(spark, data_dir("sf0.001")))
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n")
             if "FileScan parquet" in line]
    assert scans and all("cargo" not in s for s in scans)
    main = max(scans, key=len)
    assert "nr_imo" not in main and "berco" not in main
