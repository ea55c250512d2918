"""Snapshots, JDBC, republished years, current versions, overlaps, quantiles and streams."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import uuid

from pyspark.sql import functions as F

from quayside.operators import analytics as A
from quayside.operators import report as R
from quayside.operators.normalize import normalize_berthing
from quayside.sources.sinks import read_snapshots, write_counted, write_snapshot
from quayside.sources.tables import port_calls
from quayside.streaming.berthing import start_monthly_totals, start_typed_intake
from tests.conftest import data_dir
from tests.helpers import call_row, calls_df


def test_snapshot_rerun_replaces_only_its_day(spark, scratch_dir):
    calls = normalize_berthing(port_calls(spark, data_dir("sf0.001")))
    report = R.wait_report(calls)
    n = report.count()
    root = os.path.join(scratch_dir, "snap")
    write_snapshot(report, root, dt.date(2024, 1, 31))
    write_snapshot(report, root, dt.date(2024, 2, 5))
    write_snapshot(report.where(F.lit(False)), root, dt.date(2024, 2, 5))
    back = read_snapshots(spark, root)
    days = {(r["year"], r["month"], r["day"]): r["count"] for r in back.groupBy("year", "month", "day").count().collect()}
    assert days == {(2024, 1, 31): n}
    assert os.path.isdir(os.path.join(root, "year=2024", "month=2", "day=5"))
    assert dict(back.dtypes)["month"] == "int"


def test_counted_write_counts_while_writing(spark, scratch_dir):
    df = spark.range(1234).withColumn("even", F.col("id") % 2 == 0)
    got = write_counted(df, os.path.join(scratch_dir, "t"), extra_counts={"evens": F.col("even")})
    assert got == {"rows": 1234, "evens": 617}


def test_quantiles_are_within_rank_bounds(spark):
    rnd = random.Random(3)
    rows = []
    for month, n in ((1, 40), (2, 250)):
        for i in range(n):
            arrive = dt.datetime(2022, month, 5, 0, 0) + dt.timedelta(minutes=rnd.randrange(0, 600))
            rows.append(call_row(id_atracacao=f"{month}-{i}", sg_uf="QA",
                                 data_chegada=arrive.strftime("%d/%m/%Y %H:%M:%S"),
                                 data_atracacao=f"05/{month:02d}/2022 12:00:00"))
    calls = normalize_berthing(calls_df(spark, rows))
    waits = {}
    for r in calls.collect():
        waits.setdefault(r["dt_atracacao"].month, []).append(r["tempo_espera_atracacao"])
    for r in A.wait_time_quantiles(calls).collect():
        values = sorted(waits[int(r["mes_atual"])])
        n = len(values)
        assert r["n"] == n
        for est, p in ((r["median_wait"], 0.5), (r["p90_wait"], 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            target = p * n
            if n < 100:
                assert values[max(math.ceil(target), 1) - 1] == est
            else:
                assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)


def test_stream_restarts_neither_lose_nor_repeat_rows(spark, scratch_dir):
    feed = port_calls(spark, data_dir("sf0.001"))
    landing, sink, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "sink", "ckpt"))
    totals, ckpt2 = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ckpt2")
    pubs = [r[0] for r in feed.select("published_at").distinct().orderBy("published_at").collect()]
    for i, pub in enumerate(pubs):
        feed.where(F.col("published_at") == pub).write.parquet(os.path.join(landing, f"arrival={i}"))
        start_typed_intake(spark, landing + "/*", sink, ckpt).awaitTermination()
        start_monthly_totals(spark, landing + "/*", totals, ckpt2).awaitTermination()
    start_typed_intake(spark, landing + "/*", sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    want = normalize_berthing(feed, keep=["file_year", "published_at"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    from quayside.operators.stage import stage

    staged = normalize_berthing(stage(feed)).where(F.col("dt_atracacao").isNotNull())
    expect = {(r[0], r[1], r[2]): r[3] for r in staged.groupBy(
        F.year("dt_atracacao"), F.month("dt_atracacao"), "cod_uf").count().collect()}
    result = {(r["ano"], r["mes"], r["cod_uf"]): r["qtd_atracacoes"] for r in spark.read.parquet(totals).collect()}
    assert result == expect


def test_turnaround_matches_a_per_vessel_scan(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(200):
        vessel = "9000001" if i < 150 else f"90000{i % 5 + 10}"
        berth = dt.datetime(2022, 5, 1) + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 12))
        arrive = berth - dt.timedelta(minutes=rnd.randrange(0, 300))
        leave = berth + dt.timedelta(minutes=rnd.randrange(30, 900))
        rows.append(call_row(id_atracacao=str(1000 + i), nr_imo=vessel, cd_tup=f"ZZ{i % 3}",
                             data_atracacao=berth.strftime("%d/%m/%Y %H:%M:%S"),
                             data_chegada=None if i % 17 == 0 else arrive.strftime("%d/%m/%Y %H:%M:%S"),
                             data_desatracacao=None if i % 13 == 0 else leave.strftime("%d/%m/%Y %H:%M:%S")))
    calls = normalize_berthing(calls_df(spark, rows))
    got = [tuple(r) for r in A.vessel_turnaround(calls).collect()]
    by_vessel = {}
    for r in calls.collect():
        by_vessel.setdefault(r["cod_IMO"], []).append(r)
    low = dt.datetime.min
    want = []
    for vessel, visits in by_vessel.items():
        visits.sort(key=lambda r: (r["dt_atracacao"], r["id_atracacao"], r["dt_chegada"] or low,
                                   r["dt_desatracacao"] or low, r["cod_porto_informante"] or ""))
        for prev, cur in zip(visits, visits[1:]):
            gap = None
            if cur["dt_chegada"] is not None and prev["dt_desatracacao"] is not None:
                gap = (cur["dt_chegada"] - prev["dt_desatracacao"]).total_seconds() / 3600
            want.append((vessel, cur["id_atracacao"], cur["cod_porto_informante"], prev["id_atracacao"],
                         prev["cod_porto_informante"], gap))
    def key(t):
        return tuple((x is None, x) for x in t)

    assert sorted(got, key=key) == sorted(want, key=key)


def test_jobs_that_write_tables_run_side_by_side(spark):
    from concurrent.futures import ThreadPoolExecutor

    from quayside import runs
    from tests.conftest import data_dir, rows_of

    folder = data_dir("sf0.001")
    jobs = [runs.schema_conform, runs.sql_views, runs.stage_load, runs.warehouse_build, runs.load_audit,
            runs.stage_export_jdbc, runs.warehouse_export_jdbc]
    with ThreadPoolExecutor(len(jobs)) as pool:
        together = [f.result() for f in [pool.submit(lambda job=job: rows_of(job(spark, folder))) for job in jobs]]
    assert together == [rows_of(job(spark, folder)) for job in jobs]


def test_congestion_compares_a_month_with_its_last_twelve(spark):
    waited = lambda i, year, month, hours: call_row(
        id_atracacao=str(i), cd_tup="ZZAAA", data_chegada=f"05/{month:02d}/{year} 00:00:00",
        data_atracacao=f"05/{month:02d}/{year} {hours:02d}:00:00")
    calls = normalize_berthing(calls_df(spark, [
        waited(1, 2021, 1, 2), waited(2, 2021, 1, 4), waited(3, 2021, 12, 8), waited(4, 2022, 1, 10)]))
    got = [(r["ano"], r["mes"], r["calls"], r["median_wait"], r["trailing_median"], r["congestion_index"])
           for r in A.port_congestion_index(calls).orderBy("ano", "mes").collect()]
    assert got == [(2021, 1, 2, 180, 180, 1), (2021, 12, 1, 480, 240, 2), (2022, 1, 1, 600, 540, 600 / 540)]
