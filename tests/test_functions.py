"""Parsing, durations, net weight and decoding on hand-written values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quayside.functions.parsing import parse_decimal_comma, parse_lenient_int, parse_timestamp
from quayside.functions.weights import net_weight
from quayside.operators.normalize import normalize_berthing
from tests.helpers import call_row, calls_df


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_timestamps_parse_only_the_exact_layout(spark):
    values = ["05/03/2022 10:00:00", "29/02/2024 23:59:59", "31/02/2022 10:00:00", "5/3/2022 10:00:00",
              "05/03/2022", "", " 05/03/2022 10:00:00", "05/03/2022 10:00:00 ", "2022-03-05 10:00:00",
              "05/03/2022 24:00:00", "05/03/2022 12:60:00", "n/a", None]
    got = _one_column(spark, values, parse_timestamp)
    assert got[0] == dt.datetime(2022, 3, 5, 10, 0)
    assert got[1] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert got[2:] == [None] * (len(values) - 2)


def test_decimal_comma(spark):
    values = ["12,5", ",5", "1.234", "1500", " 7 ", "-3,25", "1.234,5", "", "abc", "1e3", "12,5,1", None]
    got = _one_column(spark, values, parse_decimal_comma)
    assert got == [12.5, 0.5, 1.234, 1500.0, 7.0, -3.25, None, None, None, None, None, None]


def test_lenient_int(spark):
    values = ["2", "2.9", "-2.9", ".5", "12.0", " 7 ", "+4", "2147483647", "-2147483648",
              "2,25", "1e3", "3000000000", "", "-", ".", None]
    got = _one_column(spark, values, parse_lenient_int)
    assert got == [2, 2, -2, 0, 12, 7, 4, 2147483647, -2147483648] + [None] * 7


@pytest.mark.parametrize(
    "arrival, start, end, expected",
    [
        ("13:30:00", "14:01:30", "16:01:30", [30.0, 1.5, 120.0, 58.5, 180.0, 210.0]),
        (None, "14:01:30", "16:01:30", [None, 1.5, 120.0, 58.5, 180.0, None]),
        ("15:00:00", None, None, [-60.0, None, None, None, 180.0, 120.0]),
    ],
)
def test_six_durations(spark, arrival, start, end, expected):
    day = "10/05/2022 "
    row = call_row(id_atracacao="1", data_chegada=arrival and day + arrival, data_atracacao=day + "14:00:00",
                   data_inicio_operacao=start and day + start, data_termino_operacao=end and day + end,
                   data_desatracacao=day + "17:00:00")
    out = normalize_berthing(calls_df(spark, [row])).first()
    names = ["tempo_espera_atracacao", "tempo_espera_operacao", "tempo_operacao",
             "tempo_espera_desatracacao", "tempo_atracado", "tempo_estadia"]
    assert [out[n] for n in names] == expected


def test_net_weight_rules(spark):
    rows = [("Solta", "Vazio", "20", 10.5), ("Conteinerizada", "Vazio", "40", None),
            ("Conteinerizada", "Cheio", "20", 10.5), ("Conteinerizada", "Cheio", "40", 3.0),
            ("Conteinerizada", "Cheio", "45", 10.5), (None, None, "40", 10.5),
            ("conteinerizada", "Vazio", "20", 5.0), ("Conteinerizada ", "Vazio", "20", 5.0)]
    df = spark.createDataFrame(rows, "p string, s string, z string, g double")
    got = [r[0] for r in df.select(net_weight("p", "s", "z", "g")).collect()]
    assert got[0] == 10.5 and got[1] == 0.0 and got[2] == pytest.approx(8.38)
    assert got[3:] == [-1.0, 10.5, 6.5, 5.0, 5.0]


def test_lenient_ints_are_cut_at_the_dot_and_never_rounded(spark):
    values = ["2.9999999999999999999", "-2.9999999999999999999", ".9", "-.5", "7.", "3000000000", "3000000000.5"]
    assert _one_column(spark, values, parse_lenient_int) == [2, -2, 0, 0, 7, None, None]
