"""Star-schema dimensions derived from the typed berthing table atracacao.

Each dimension is a distinct projection: a hash aggregate with map-side
combining, so hot values collapse before the shuffle.  NULL counts as a value
and text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.calendar import calendar_columns
from quayside.operators.normalize import STAGED_CALLS_SQL


def dim_port(calls: DataFrame) -> DataFrame:
    """dim_porto: distinct (cod_porto_informante, cod_uf); a port in two states gives two rows."""
    return calls.select("cod_porto_informante", "cod_uf").distinct()


def dim_location(calls: DataFrame) -> DataFrame:
    """dim_localizacao: distinct (municipio, cod_uf, nome_uf, regiao_hidrografica)."""
    return calls.select("municipio", "cod_uf", "nome_uf", "regiao_hidrografica").distinct()


def dim_berth(calls: DataFrame) -> DataFrame:
    """dim_berco: distinct (id_berco, nome_berco), long names in full."""
    return calls.select("id_berco", "nome_berco").distinct()


def date_bounds(calls: DataFrame) -> DataFrame:
    """One row: earliest and latest berthing time (both NULL when there is none)."""
    return calls.agg(
        F.min("dt_atracacao").alias("data_inicial"), F.max("dt_atracacao").alias("data_final")
    )


def date_spine(calls: DataFrame) -> DataFrame:
    """One row per date (``data``) from the earliest to the latest berthing date.

    Generated from the one-row bounds table, so its size is the number of days
    covered, independent of the call volume; empty when no call has a time."""
    return date_bounds(calls).select(
        F.explode(
            F.sequence(F.to_date("data_inicial"), F.to_date("data_final"), F.expr("INTERVAL 1 DAY"))
        ).alias("data")
    )


def dim_calendar(calls: DataFrame) -> DataFrame:
    """dim_tempo: one row per day from the earliest to the latest berthing date.

    Steps over dates, not timestamps, so the last day is included whatever
    its time of day.  The spine is generated from a one-row bounds table; its
    length is the number of days covered, independent of the call volume."""
    return date_spine(calls).select("data", *[c.alias(n) for n, c in calendar_columns("data").items()])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over port_calls, used to test the plans.


DIM_PORT_SQL = f"WITH {STAGED_CALLS_SQL}\nSELECT DISTINCT cod_porto_informante, cod_uf FROM atracacao"
DIM_LOCATION_SQL = (f"WITH {STAGED_CALLS_SQL}\nSELECT DISTINCT municipio, cod_uf, nome_uf, "
                    "regiao_hidrografica FROM atracacao")
DIM_BERTH_SQL = f"WITH {STAGED_CALLS_SQL}\nSELECT DISTINCT id_berco, nome_berco FROM atracacao"
DATE_BOUNDS_SQL = (f"WITH {STAGED_CALLS_SQL}\nSELECT min(dt_atracacao) AS data_inicial, "
                   "max(dt_atracacao) AS data_final FROM atracacao")

# CTE calendar: one row per day between the earliest and latest berthing date.
CALENDAR_CTE_SQL = """
calendar_days AS (
  SELECT CAST(unnest(generate_series(CAST(min(dt_atracacao) AS DATE), CAST(max(dt_atracacao) AS DATE),
                                     INTERVAL 1 DAY)) AS DATE) AS data
  FROM atracacao),
calendar AS (
  SELECT data, strftime(data, '%Y') AS ano, strftime(data, '%m') AS mes, strftime(data, '%d') AS dia,
         strftime(data, '%Y-%m') AS ano_mes, strftime(data, '%Y') || '-' || CAST(quarter(data) AS VARCHAR) AS trimestre
  FROM calendar_days)"""

DIM_CALENDAR_SQL = f"WITH {STAGED_CALLS_SQL},{CALENDAR_CTE_SQL}\nSELECT * FROM calendar"
DATE_SPINE_SQL = f"WITH {STAGED_CALLS_SQL},{CALENDAR_CTE_SQL}\nSELECT data FROM calendar_days"
