"""Warehouse and report behaviour on small hand-built feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators import dimensions as Dm
from quayside.operators import facts as Fa
from quayside.operators import report as R
from quayside.operators.normalize import normalize_berthing, normalize_cargo
from quayside.operators.stage import stage
from tests.helpers import PUBLISHED, call_row, calls_df, cargo_df, cargo_row


def _calls(spark, rows):
    return normalize_berthing(calls_df(spark, rows))


def test_stage_keeps_only_each_years_latest_edition(spark):
    early = PUBLISHED - dt.timedelta(days=200)
    rows = [call_row(id_atracacao="1", file_year=2023, published_at=early),
            call_row(id_atracacao="2", file_year=2023, published_at=PUBLISHED),
            call_row(id_atracacao="2", file_year=2023, published_at=PUBLISHED),
            call_row(id_atracacao="3", file_year=2022, published_at=early)]
    got = sorted((r["id_atracacao"], r["file_year"]) for r in stage(calls_df(spark, rows)).collect())
    assert got == [("2", 2023), ("2", 2023), ("3", 2022)]


def test_calendar_includes_the_last_day(spark):
    calls = _calls(spark, [call_row(id_atracacao="1", data_atracacao="01/01/2022 18:00:00"),
                           call_row(id_atracacao="2", data_atracacao="03/01/2022 06:00:00"),
                           call_row(id_atracacao="3", data_atracacao=None)])
    cal = Dm.dim_calendar(calls).orderBy("data").collect()
    assert [r["data"] for r in cal] == [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 1, 3)]
    assert (cal[0]["ano"], cal[0]["mes"], cal[0]["dia"], cal[0]["ano_mes"], cal[0]["trimestre"]) == (
        "2022", "01", "01", "2022-01", "2022-1")


def test_calendar_is_empty_without_berthing_times(spark):
    calls = _calls(spark, [call_row(id_atracacao="1")])
    assert Dm.dim_calendar(calls).count() == 0


def _month_calls(n, day, state="QA", town="Itamo", region="Sul", port="ZZAAA"):
    return [call_row(id_atracacao=f"{day}{i}", data_atracacao=day, sg_uf=state, municipio=town,
                     regiao_geografica=region, cd_tup=port) for i in range(n)]


def test_missing_months_are_never_replaced(spark):
    rows = (_month_calls(10, "10/01/2021 10:00:00") + _month_calls(3, "10/05/2021 10:00:00")
            + _month_calls(15, "10/01/2022 10:00:00"))
    rep = {(r["ano_atual"], r["mes_atual"]): r for r in R.wait_report(_calls(spark, rows)).collect()}
    jan = rep[("2022", "01")]
    assert (jan["ano_anterior"], jan["mes_comparacao"], jan["qtd_atracacoes_periodo_anterior"]) == ("2021", "01", 10)
    assert jan["diferenca"] == 5 and abs(jan["variacao_percentual"] - 1 / 3) < 1e-12
    assert rep[("2021", "05")]["qtd_atracacoes_periodo_anterior"] is None
    prior = {(r["ano_atual"], r["mes_atual"]): r
             for r in R.wait_report(_calls(spark, rows), divisor="prior").collect()}
    assert prior[("2022", "01")]["variacao_percentual"] == 0.5
    lagged = R.wait_report_twelve_rows(_calls(spark, rows)).collect()
    assert all(r["qtd_atracacoes_periodo_anterior"] is None for r in lagged)


def test_shared_town_name_counts_once_per_state(spark):
    rows = (_month_calls(1, "10/03/2022 10:00:00", state="QA", region="Sul", port="ZZAAA")
            + _month_calls(1, "11/03/2022 10:00:00", state="QB", region="Norte", port="ZZBBB"))
    calls = _calls(spark, rows)
    rep = {r["cod_uf"]: r["qtd_atracacoes"] for r in R.wait_report(calls).collect()}
    assert rep == {"QA": 1, "QB": 1}
    ref = R.wait_report_name_joins(calls, Dm.dim_location(calls), Dm.dim_port(calls)).collect()
    assert sorted((r["cod_uf"], r["qtd_atracacoes"]) for r in ref) == [("QA", 2), ("QB", 2)]
    shared_port = _calls(spark, _month_calls(1, "10/03/2022 10:00:00", state="QA")
                         + _month_calls(1, "11/03/2022 10:00:00", state="QB"))
    ref2 = R.wait_report_name_joins(shared_port, Dm.dim_location(shared_port), Dm.dim_port(shared_port))
    assert sorted((r["cod_uf"], r["qtd_atracacoes"]) for r in ref2.collect()) == [("QA", 4), ("QB", 4)]


def test_null_municipality_lands_in_null_location_for_name_joins(spark):
    calls = _calls(spark, _month_calls(2, "10/03/2022 10:00:00", town=None))
    ref = R.wait_report_name_joins(calls, Dm.dim_location(calls), Dm.dim_port(calls)).collect()
    assert [(r["cod_uf"], r["regiao_hidrografica"], r["qtd_atracacoes"]) for r in ref] == [(None, None, 2)]
    rep = R.wait_report(calls).collect()
    assert [(r["cod_uf"], r["regiao_hidrografica"], r["qtd_atracacoes"]) for r in rep] == [("QA", "Sul", 2)]


def test_report_totals_add_up_to_calls_in_the_years(spark):
    rows = (_month_calls(4, "10/03/2022 10:00:00") + _month_calls(2, "31/12/2020 23:00:00")
            + [call_row(id_atracacao="x", data_atracacao="not a date")])
    calls = _calls(spark, rows)
    total = R.wait_report(calls).agg(F.sum("qtd_atracacoes")).first()[0]
    assert total == 4
    assert R.monthly_totals(calls).agg(F.sum("qtd_atracacoes")).first()[0] == 6


def test_cargo_fact_keeps_orphans_and_multiplies_repeated_calls(spark):
    calls = _calls(spark, [call_row(id_atracacao="7", data_atracacao="10/03/2022 10:00:00", sg_uf="QA"),
                           call_row(id_atracacao="7", data_atracacao="11/03/2022 10:00:00", sg_uf="QA")])
    cargo = normalize_cargo(cargo_df(spark, [cargo_row(id_carga="a", id_atracacao="7"),
                                             cargo_row(id_carga="b", id_atracacao="404"),
                                             cargo_row(id_carga="c", id_atracacao=None)]))
    fact = Fa.fact_cargo(cargo, calls).collect()
    by_id = {}
    for r in fact:
        by_id.setdefault(r["id_carga"], []).append(r)
    assert len(by_id["a"]) == 2 and all(r["cod_uf_atracacao"] == "QA" for r in by_id["a"])
    for orphan in ("b", "c"):
        assert len(by_id[orphan]) == 1
        assert all(by_id[orphan][0][c] is None for c in Fa.CALL_COLUMNS)
    assert len(Fa.fact_cargo(cargo, calls).columns) == 34


def test_berthing_fact_decodes_and_keeps_state_last(spark):
    calls = _calls(spark, [call_row(id_atracacao="1", tipo_operacao="3", tipo_navegacao_atracacao="6",
                                    nacionalidade_armador="2", flag_mc_operacao_atracacao=None, sg_uf="QA")])
    f = Fa.fact_berthing(calls)
    assert f.columns[-1] == "cod_uf" and len(f.columns) == 26
    r = f.first()
    assert (r["tipo_operacao"], r["tipo_navegacao"], r["nacionalidade_armador"], r["contabiliza_movimentacao"]) == (
        "Apoio", "6", "Estrangeira", "N")


def test_written_tables_have_their_declared_schemas(spark):
    from quayside import runs
    from quayside.schemas import DECLARED
    from tests.conftest import data_dir

    got = {}
    for r in runs.schema_conform(spark, data_dir("sf0.001")).collect():
        got.setdefault(r["table_name"], []).append((r["position"], r["column_name"], r["data_type"]))
    assert set(got) == set(DECLARED) - {"tempo_espera"}
    for name, cols in got.items():
        want = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(DECLARED[name].fields)]
        assert sorted(cols) == want, name


def test_a_towns_region_may_come_from_a_call_without_berthing_time(spark):
    rows = _month_calls(2, "10/01/2021 10:00:00", region="Sul") + [
        call_row(id_atracacao="x", sg_uf="QA", municipio="Itamo", regiao_geografica="Norte", cd_tup="ZZAAA")]
    got = [(r["regiao_hidrografica"], r["qtd_atracacoes"]) for r in R.monthly_totals(_calls(spark, rows)).collect()]
    assert got == [("Norte", 2)]
