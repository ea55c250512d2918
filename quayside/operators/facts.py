"""Fact tables: the decoded berthing fact and the cargo fact joined to its calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.decoding import (
    NATIONALITY_LABELS,
    NAVIGATION_LABELS,
    OPERATION_LABELS,
    decode_movement_flag,
    decode_nationality,
    decode_navigation,
    decode_operation,
)
from quayside.operators.normalize import STAGED_CALLS_SQL, STAGED_CARGO_SQL
from quayside.schemas import ATRACACOES_FATO, CARGA

CALL_COLUMNS = ["dt_atracacao", "cod_porto_atracacao", "municipio", "ano_atracacao",
                "mes_atracacao", "cod_uf_atracacao"]


def fact_berthing(calls: DataFrame) -> DataFrame:
    """atracacoes_fato: one row per call with its coded columns decoded and cod_uf last."""
    decoded = {
        "tipo_operacao": decode_operation("tipo_operacao"),
        "tipo_navegacao": decode_navigation("tipo_navegacao"),
        "nacionalidade_armador": decode_nationality("nacionalidade_armador"),
        "contabiliza_movimentacao": decode_movement_flag("contabiliza_movimentacao"),
    }
    return calls.select(
        *[decoded.get(n, F.col(n)).alias(n) for n in ATRACACOES_FATO.fieldNames()]
    )


def call_attributes(calls: DataFrame) -> DataFrame:
    """Per call row: its id (as ``call_id``) and the six columns the cargo fact takes."""
    return calls.select(
        F.col("id_atracacao").alias("call_id"),
        "dt_atracacao",
        F.col("cod_porto_informante").alias("cod_porto_atracacao"),
        "municipio",
        F.year("dt_atracacao").alias("ano_atracacao"),
        F.month("dt_atracacao").alias("mes_atracacao"),
        F.col("cod_uf").alias("cod_uf_atracacao"),
    )


def attach_calls(rows: DataFrame, calls: DataFrame, how: str = "left") -> DataFrame:
    """Pair each row with every call row of exactly the same id_atracacao.

    Rows with a NULL or unknown id keep NULL call columns.  One shuffled
    equi-join: adaptive execution splits a hot call id (one call may carry a
    large share of the cargo) across tasks and broadcasts the call side when it
    turns out small at run time."""
    attrs = call_attributes(calls)
    return rows.join(attrs, rows["id_atracacao"] == attrs["call_id"], how).drop("call_id")


def fact_cargo(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """cargas_fato: each cargo row with its call's berthing time, port, town, year,
    month and state; orphans once with NULL call columns, repeated call ids
    multiplying their cargo rows."""
    first28 = CARGA.fieldNames()[:28]
    return attach_calls(cargo.select(*first28), calls).select(*first28, *CALL_COLUMNS)


def join_cargo_berthing(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Each cargo row with its matching call rows: id_carga, id_atracacao, call_found,
    dt_atracacao and cod_porto_informante."""
    attrs = calls.select(
        F.col("id_atracacao").alias("call_id"), "dt_atracacao", "cod_porto_informante"
    )
    j = cargo.select("id_carga", "id_atracacao").join(
        attrs, F.col("id_atracacao") == F.col("call_id"), "left"
    )
    return j.select(
        "id_carga", "id_atracacao", F.col("call_id").isNotNull().alias("call_found"),
        "dt_atracacao", "cod_porto_informante",
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the feeds, used to test the plans.

def _decode_case(col: str, labels: dict[str, str]) -> str:
    cases = " ".join("WHEN {} = '{}' THEN '{}'".format(col, k, v.replace("'", "''")) for k, v in labels.items())
    return f"CASE {cases} ELSE {col} END"


FACT_BERTHING_SELECT_SQL = ", ".join(
    {
        "tipo_operacao": _decode_case("tipo_operacao", OPERATION_LABELS) + " AS tipo_operacao",
        "tipo_navegacao": _decode_case("tipo_navegacao", NAVIGATION_LABELS) + " AS tipo_navegacao",
        "nacionalidade_armador": _decode_case("nacionalidade_armador", NATIONALITY_LABELS)
        + " AS nacionalidade_armador",
        "contabiliza_movimentacao": "CASE WHEN contabiliza_movimentacao = '1' THEN 'S' ELSE 'N' END "
        "AS contabiliza_movimentacao",
    }.get(n, n)
    for n in ATRACACOES_FATO.fieldNames()
)

# The berthing fact over the staged calls.
FACT_BERTHING_SQL = f"WITH {STAGED_CALLS_SQL}\nSELECT {FACT_BERTHING_SELECT_SQL} FROM atracacao"

_CARGO_28_SQL = ", ".join("c." + n for n in CARGA.fieldNames()[:28])

# CTE fact_cargo: staged cargo left-joined to the staged calls.
FACT_CARGO_CTE_SQL = f"""
fact_cargo AS (
  SELECT {_CARGO_28_SQL}, a.dt_atracacao, a.cod_porto_informante AS cod_porto_atracacao, a.municipio,
         CAST(year(a.dt_atracacao) AS INTEGER) AS ano_atracacao,
         CAST(month(a.dt_atracacao) AS INTEGER) AS mes_atracacao, a.cod_uf AS cod_uf_atracacao
  FROM carga c LEFT JOIN atracacao a ON c.id_atracacao = a.id_atracacao)"""

FACT_CARGO_SQL = f"WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL},{FACT_CARGO_CTE_SQL}\nSELECT * FROM fact_cargo"

JOIN_CARGO_BERTHING_SQL = f"""
WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL}
SELECT c.id_carga, c.id_atracacao, a.id_atracacao IS NOT NULL AS call_found, a.dt_atracacao,
       a.cod_porto_informante
FROM carga c LEFT JOIN atracacao a ON c.id_atracacao = a.id_atracacao"""
