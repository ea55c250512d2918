"""Releases of the warehouse: complete, replaced one by one, and compared with the one before."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quayside.plans import releases as Re
from tests.conftest import rows_of
from tests.helpers import PUBLISHED, call_row, calls_df, cargo_df, cargo_row


def _feeds(spark):
    early, late = PUBLISHED - dt.timedelta(days=90), PUBLISHED
    calls = [call_row(id_atracacao=i, file_year=y, published_at=p, sg_uf="QA", cd_tup=port, data_atracacao="03/02/2022 10:00:00")
             for i, y, p, port in (("1", 2022, early, "ZZA"), ("1", 2022, early, "ZZA"), ("2", 2022, early, "ZZA"),
                                   ("1", 2022, late, "ZZA"), ("2", 2022, late, "ZZB"), ("3", 2021, early, None))]
    cargo = [cargo_row(id_carga=str(n), id_atracacao=i, published_at=late, vl_peso_carga_bruta="1,5") for n, i in enumerate(["1", "2", "2", None])]
    return calls_df(spark, calls), cargo_df(spark, cargo)


def test_changes_equal_a_plain_comparison_of_the_releases(spark, scratch_dir):
    calls, cargo = _feeds(spark)
    got = rows_of(Re.release_changes(spark, calls, cargo, scratch_dir))
    before, want = {}, set()
    for moment, name in Re.publications(calls, cargo):
        for table, df in Re.read_release(spark, scratch_dir, name).items():
            now, old = rows_of(df), before.get(table) or rows_of(df.limit(0))
            want.add((moment, table, now.total(), (now - old).total(), (old - now).total()))
            before[table] = now
    assert set(got) == want and len(want) == 16
    atracacao = sorted(r[2:] for r in want if r[1] == "atracacao")
    assert atracacao == [(3, 1, 2), (4, 4, 0)]
    assert rows_of(Re.release_changes(spark, calls, cargo, scratch_dir)) == got


def test_changes_count_repeats_and_tell_where_nulls_are(spark):
    kind = "a string, b string"
    releases = [spark.createDataFrame(rows, kind) for rows in (
        [("x", None), ("x", None)], [(None, "x"), ("x", None), ("x", None), ("x", None)], [], [("", None), (None, None)])]
    assert Re.row_changes(releases) == [(2, 0), (2, 0), (0, 4), (2, 0)]


def test_rows_are_compared_without_shuffling_their_text(spark, monkeypatch):
    plans, kind = [], type(spark.range(1))
    first = kind.first
    monkeypatch.setattr(kind, "first", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or first(df))
    Re.row_changes([spark.createDataFrame([("long text",)], "a string")] * 2)
    shuffles = [line for plan in plans for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and all("h1" in line and "h2" in line for line in shuffles)


def test_a_failed_build_leaves_the_current_release(spark, scratch_dir, monkeypatch):
    calls, cargo = _feeds(spark)
    (first, first_name), (second, second_name) = Re.publications(calls, cargo)
    with pytest.raises(FileNotFoundError):
        Re.read_release(spark, scratch_dir)
    Re.build_release(spark, calls, cargo, scratch_dir, first, first_name)
    real = Re.write_counted
    monkeypatch.setattr(Re, "write_counted", lambda df, path: real(df, path) if "cargas_fato" not in path else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        Re.build_release(spark, calls, cargo, scratch_dir, second, second_name)
    assert os.path.isdir(os.path.join(scratch_dir, f"release={second_name}"))
    assert Re.read_release(spark, scratch_dir)["atracacao"].count() == 4
    monkeypatch.undo()
    Re.build_release(spark, calls, cargo, scratch_dir, second, second_name)
    assert Re.read_release(spark, scratch_dir)["atracacao"].count() == 3
    assert Re.read_release(spark, scratch_dir, first_name)["atracacao"].count() == 4
