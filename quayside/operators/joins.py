"""Joins of the berthing fact to its dimensions.

Dimension keys are completed so joins never multiply calls: locations are
reduced to one row per (municipio, cod_uf) and ports are matched on the full
(port, state) pair, NULL equal to NULL.  No broadcast is forced: adaptive
execution broadcasts a dimension when its measured size is small and keeps a
shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.dimensions import CALENDAR_CTE_SQL
from quayside.operators.normalize import STAGED_CALLS_SQL


def join_calendar(calls: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each call with the calendar row of its berthing date (NULL when undated)."""
    cal = calendar.select(F.col("data").alias("_day"), "data", "ano", "mes")
    j = calls.select("id_atracacao", "dt_atracacao").join(
        cal, F.to_date("dt_atracacao") == F.col("_day"), "left"
    )
    return j.select("id_atracacao", "dt_atracacao", "data", "ano", "mes")


def reduce_locations(locations: DataFrame) -> DataFrame:
    """One location per (municipio, cod_uf): the smallest state name and region."""
    return locations.groupBy("municipio", "cod_uf").agg(
        F.min("nome_uf").alias("nome_uf"), F.min("regiao_hidrografica").alias("regiao_hidrografica")
    )


def join_location(calls: DataFrame, locations: DataFrame) -> DataFrame:
    """Each call with its location, keyed by municipality and state (NULL equal to NULL)."""
    loc = reduce_locations(locations).select(
        F.col("municipio").alias("_m"), F.col("cod_uf").alias("_u"), "nome_uf", "regiao_hidrografica"
    )
    c = calls.select("id_atracacao", "municipio", "cod_uf")
    j = c.join(loc, c["municipio"].eqNullSafe(loc["_m"]) & c["cod_uf"].eqNullSafe(loc["_u"]), "left")
    return j.select("id_atracacao", "municipio", "cod_uf", "nome_uf", "regiao_hidrografica")


def join_port(calls: DataFrame, ports: DataFrame) -> DataFrame:
    """Each call with port_found: whether the port dimension holds its (port, state) pair."""
    p = ports.select(
        F.col("cod_porto_informante").alias("_p"), F.col("cod_uf").alias("_u")
    ).distinct().withColumn("_hit", F.lit(True))
    c = calls.select("id_atracacao", "cod_porto_informante", "cod_uf")
    j = c.join(
        p, c["cod_porto_informante"].eqNullSafe(p["_p"]) & c["cod_uf"].eqNullSafe(p["_u"]), "left"
    )
    return j.select(
        "id_atracacao", "cod_porto_informante", "cod_uf",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("port_found"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over port_calls, used to test the plans.

JOIN_CALENDAR_SQL = f"""
WITH {STAGED_CALLS_SQL},{CALENDAR_CTE_SQL}
SELECT a.id_atracacao, a.dt_atracacao, c.data, c.ano, c.mes
FROM atracacao a LEFT JOIN calendar c ON CAST(a.dt_atracacao AS DATE) = c.data"""

JOIN_LOCATION_SQL = f"""
WITH {STAGED_CALLS_SQL},
loc AS (SELECT municipio, cod_uf, min(nome_uf) AS nome_uf, min(regiao_hidrografica) AS regiao_hidrografica
        FROM (SELECT DISTINCT municipio, cod_uf, nome_uf, regiao_hidrografica FROM atracacao) d
        GROUP BY municipio, cod_uf)
SELECT a.id_atracacao, a.municipio, a.cod_uf, l.nome_uf, l.regiao_hidrografica
FROM atracacao a LEFT JOIN loc l
  ON a.municipio IS NOT DISTINCT FROM l.municipio AND a.cod_uf IS NOT DISTINCT FROM l.cod_uf"""

JOIN_PORT_SQL = f"""
WITH {STAGED_CALLS_SQL},
ports AS (SELECT DISTINCT cod_porto_informante, cod_uf FROM atracacao)
SELECT a.id_atracacao, a.cod_porto_informante, a.cod_uf,
       EXISTS (SELECT 1 FROM ports p WHERE p.cod_porto_informante IS NOT DISTINCT FROM a.cod_porto_informante
               AND p.cod_uf IS NOT DISTINCT FROM a.cod_uf) AS port_found
FROM atracacao a"""
