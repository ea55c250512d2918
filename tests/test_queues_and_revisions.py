"""Port queues, report revisions and wait forecasts against plain counts."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from quayside import runs
from quayside.operators import forecast as Fo
from quayside.operators import report as R
from quayside.operators.normalize import normalize_berthing
from quayside.operators.queues import port_queue_daily
from quayside.operators.revisions import edition_months, report_as_of, report_history, report_revisions
from quayside.operators.stage import stage
from quayside.session import tables_root
from quayside.sources.sinks import read_snapshots
from tests.conftest import data_dir, rows_of
from tests.helpers import PUBLISHED, call_row, calls_df

TEXT = "%d/%m/%Y %H:%M:%S"


def test_queues_count_every_second(spark):
    rng, start = random.Random(3), dt.datetime(2022, 5, 1)
    at = lambda: start + dt.timedelta(hours=rng.choice([0, 6, 12, 24, 25, 48, 100, 120]))
    rows = [dict(id_atracacao=str(i % 30), cd_tup=rng.choice(["ZZA", "ZZB", None]), data_chegada=at().strftime(TEXT),
                 data_atracacao=at().strftime(TEXT), data_desatracacao=rng.choice([None, at().strftime(TEXT)])) for i in range(60)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in port_queue_daily(normalize_berthing(
        calls_df(spark, [call_row(**r) for r in rows]))).collect()}
    visits = {tuple(r.values()) for r in rows}
    parse = lambda t: t and dt.datetime.strptime(t, TEXT)
    want = {}
    for port in ("ZZA", "ZZB", None):
        spans = [(kind, parse(v[a]), parse(v[b])) for v in visits if v[1] == port for kind, a, b in ((0, 2, 3), (1, 3, 4))]
        for hour in range(24 * 6):
            t = start + dt.timedelta(hours=hour)
            now = [sum(k == kind and a is not None and b is not None and a <= t < b for k, a, b in spans) for kind in (0, 1)]
            if any(now):
                top = want.setdefault((port, t.date()), [0, 0, 0, 0])
                want[port, t.date()] = [max(top[0], now[0]), max(top[1], now[1]), top[2] + now[0], top[3] + now[1]]
    assert got == {k: tuple(v) for k, v in want.items()} and want


def _published(spark, feed, moment):
    return R.wait_report(normalize_berthing(stage(feed.where(F.col("published_at") <= moment))))


def test_revisions_equal_the_difference_of_whole_reports(spark):
    rng, days = random.Random(9), [PUBLISHED + dt.timedelta(days=30 * i) for i in range(5)]
    rows = [call_row(id_atracacao=str(i), file_year=rng.choice([2021, 2022]), published_at=rng.choice(days), sg_uf=rng.choice(["QA", None]),
                     municipio=rng.choice(["Itamo", "Lagu", None]), regiao_geografica=rng.choice(["Norte", "Sul", None]),
                     data_chegada=rng.choice([None, "01/01/2022 00:00:00"]), data_desatracacao=rng.choice([None, "09/09/2022 00:00:00"]),
                     data_atracacao=rng.choice([None, "05/01/2022 10:00:00", "05/01/2021 10:00:00", "05/02/2019 10:00:00"]))
            for i in range(120)]
    feed = calls_df(spark, rows)
    history = report_history(edition_months(feed)).cache()
    changes, before = {}, {}
    for r in report_revisions(history).collect():
        changes.setdefault(r["published_at"], {})[tuple(r)[1:5]] = tuple(r)[5:]
    for day in days:
        assert rows_of(report_as_of(history, day)) == rows_of(_published(spark, feed, day))
        after = {tuple(r)[:4]: tuple(r)[4:7] for r in _published(spark, feed, day).collect()}
        none = (None, None, None)
        want = {k: ("added" if k not in before else "withdrawn" if k not in after else "changed", *after.get(k, none), *before.get(k, none))
                for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
        assert changes.get(day.replace(tzinfo=None), {}) == want
        before = after


def test_revisions_add_up_to_the_report_and_leave_snapshots(spark):
    folder = data_dir("sf0.001")
    got = runs.report_revisions(spark, folder)
    sums = got.groupBy("cod_uf", "regiao_hidrografica", "ano_atual", "mes_atual").agg(
        F.sum(F.coalesce("qtd_atracacoes", F.lit(0)) - F.coalesce("prev_qtd_atracacoes", F.lit(0))).alias("n")).where("n != 0")
    report = R.wait_report(runs.atracacao(spark, folder))
    assert rows_of(sums) == rows_of(report.select(*sums.columns[:4], "qtd_atracacoes"))
    snapshots = read_snapshots(spark, f"{tables_root(spark, folder)}/analytics/tempo_espera_publicado")
    last = snapshots.agg(F.max(F.struct("year", "month", "day")).alias("d")).first()["d"]
    assert rows_of(snapshots.where(F.struct("year", "month", "day") == F.struct(*map(F.lit, last))).drop("year", "month", "day")) == rows_of(report)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecasts_keep_their_error_bounds(spark, scale):
    folder = data_dir(scale)
    calls = [r for r in runs.atracacao(spark, folder).where("tempo_espera_atracacao IS NOT NULL").select(
        "id_atracacao", "cod_porto_informante", "dt_atracacao", "tempo_espera_atracacao").collect()]
    learnt = {}
    for r in calls:
        if r["dt_atracacao"].year < 2023:
            learnt.setdefault(r["cod_porto_informante"], []).append(r["tempo_espera_atracacao"])
    norms, every = {p: median(w) for p, w in learnt.items()}, median([w for ws in learnt.values() for w in ws])
    due = [r for r in calls if r["dt_atracacao"].year == 2023]
    got = runs.wait_time_forecast(spark, folder).collect()
    assert len(got) == len(due)
    error = sum(abs(r["previsao_espera"] - r["tempo_espera_atracacao"]) for r in got)
    assert error <= 1.05 * sum(abs(norms.get(r["cod_porto_informante"], every) - r["tempo_espera_atracacao"]) for r in due)
    ports, predicted = {r["id_atracacao"]: r["cod_porto_informante"] for r in due}, {}
    for r in got:
        predicted.setdefault(ports[r["id_atracacao"]], []).append(r["previsao_espera"])
    for port, values in predicted.items():
        if len(learnt.get(port, [])) >= 300:
            assert abs(median(values) - norms[port]) <= 0.25 * norms[port]


def test_unknown_ports_get_the_wait_of_all_calls(spark):
    wait = lambda i, port, minutes: call_row(id_atracacao=str(i), cd_tup=port, data_chegada="01/01/2022 00:00:00",
                                             data_atracacao=f"01/01/2022 00:{minutes:02d}:00")
    past = normalize_berthing(calls_df(spark, [wait(i, "ZZA", 30) for i in range(9)] + [wait(9, None, 10)]))
    model = Fo.learn_waits(past)
    got = {r["cod_porto_informante"]: r["previsao_espera"] for r in Fo.forecast_waits(
        normalize_berthing(calls_df(spark, [wait(1, "ZZA", 1), wait(2, "ZZX", 1), wait(3, None, 1)])), model).collect()}
    assert got["ZZA"] == got["ZZX"] == 30 and 10 < got[None] < 30
    nothing = Fo.learn_waits(past.where("false"))
    assert [r["previsao_espera"] for r in Fo.forecast_waits(past.limit(1), nothing).collect()] == [0]
