"""Yearly port statistics with subtotals, and how long coastal cargo was under way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.durations import seconds_between
from quayside.operators.normalize import STAGED_CALLS_SQL, STAGED_CARGO_SQL
from quayside.operators.stays import with_earlier_max

#: Levels of the yearbook with the places that name a member; finer ones are NULL.
PLACES = ("regiao_hidrografica", "cod_uf", "cod_porto_informante")
LEVELS = {"country": 0, "region": 1, "state": 2, "port": 3}


def _at_all_levels(rows: DataFrame) -> DataFrame:
    """Each row once for every level, with the places finer than the level NULL."""
    def member(level: str, n: int):
        return F.struct(F.lit(level).alias("level"), *[(F.col(p) if i < n else F.lit(None).cast("string")).alias(p) for i, p in enumerate(PLACES)])

    others = [c for c in rows.columns if c not in PLACES]
    return rows.select(*others, F.inline(F.array(*[member(*x) for x in LEVELS.items()])))


def port_yearbook(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Calls, vessels, waiting hours and tonnes per berthing year for the country, its regions, their states and ports.

    Equal calls count once, vessels by their distinct numbers, and a cargo row once in
    every row of the result with a call of its id, however many such calls there are.
    NULL places count as places.  Calls are summed per port and vessel, and cargo per
    call id, before they are counted again for the wider levels."""
    member = ["ano", "level", *PLACES]
    visits = calls.where("dt_atracacao IS NOT NULL").select(
        F.year("dt_atracacao").alias("ano"), *PLACES, "id_atracacao", "cod_IMO", "dt_chegada", "dt_atracacao").distinct()
    vessels = visits.groupBy("ano", *PLACES, "cod_IMO").agg(F.count("*").alias("n"), F.sum(seconds_between("dt_chegada", "dt_atracacao")).alias("wait"))
    counted = _at_all_levels(vessels).groupBy(*member).agg(
        F.sum("n").alias("calls"), F.count_distinct("cod_IMO").alias("vessels"), (F.sum("wait") / F.lit(3600.0)).alias("wait_hours"))
    weights = cargo.groupBy("id_atracacao").agg(F.sum(F.col("peso_bruto").cast("decimal(28,6)")).alias("weight")).where("weight IS NOT NULL")
    loaded = visits.select("ano", *PLACES, "id_atracacao").distinct().join(weights, "id_atracacao")
    tonnes = _at_all_levels(loaded).distinct().groupBy(*member).agg(F.sum("weight").cast("double").alias("tonnes"))
    columns = ["calls", "vessels", "wait_hours", "tonnes"]
    return counted.unionByName(tonnes, allowMissingColumns=True).groupBy(*member).agg(*[F.max(c).alias(c) for c in columns])


def coastal_transit_times(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Per arrival and port of origin of the cargo it unloads: the tonnes, and the time since the vessel last left that port.

    An arrival is a distinct call id, vessel, port and arrival time, none NULL.  Origins
    are other ports that report calls.  ``left_at`` is the vessel's latest departure from
    there up to the arrival, NULL if there is none; it may have called elsewhere since."""
    port = F.col("cod_porto_informante")
    arrivals = calls.select("id_atracacao", "cod_IMO", "cod_porto_informante", "dt_chegada").dropna().distinct()
    unloaded = cargo.where("sentido_operacao = 'Desembarcados'").groupBy("id_atracacao", "cod_porto_origem").agg(
        F.sum(F.col("peso_bruto").cast("decimal(28,6)")).cast("double").alias("tonnes"))
    origins = calls.select(port.alias("cod_porto_origem")).distinct()
    trips = arrivals.join(unloaded.join(origins, "cod_porto_origem", "left_semi"), "id_atracacao").where("cod_porto_origem != cod_porto_informante")
    # Departures and arrivals of a vessel and port of origin in one order, departures first at the same moment.
    left = calls.where("cod_IMO IS NOT NULL AND dt_desatracacao IS NOT NULL").select(
        F.struct("cod_IMO", port.alias("port")).alias("leg"), F.col("dt_desatracacao").alias("at")).distinct()
    moments = trips.select(F.struct("cod_IMO", F.col("cod_porto_origem").alias("port")).alias("leg"), F.col("dt_chegada").alias("at"), F.struct("*").alias("trip"))
    met = with_earlier_max(left.unionByName(moments, allowMissingColumns=True), "leg", "at", F.when(F.col("trip").isNull(), F.col("at")),
                           "left_at", then=F.col("trip").isNotNull())
    return met.where("trip IS NOT NULL").select(
        *[F.col(f"trip.{c}") for c in ("id_atracacao", "cod_IMO", "cod_porto_informante", "dt_chegada", "cod_porto_origem", "tonnes")],
        "left_at", (seconds_between("left_at", "at") / F.lit(3600.0)).alias("transit_hours"))


# Equivalent SQL (DuckDB dialect).

def _level_sql(level: str, n: int) -> str:
    kept = ", ".join(p if i < n else f"NULL AS {p}" for i, p in enumerate(PLACES))
    same = " AND ".join(["x.ano = v.ano", *[f"x.{p} IS NOT DISTINCT FROM v.{p}" for p in PLACES[:n]]])
    return f"""
SELECT ano, '{level}' AS level, {kept}, count(*) AS calls, count(DISTINCT cod_IMO) AS vessels,
       sum(date_diff('second', dt_chegada, dt_atracacao)) / 3600.0 AS wait_hours,
       (SELECT CAST(sum(w.weight) AS DOUBLE) FROM weights w WHERE w.id_atracacao IN (
         SELECT x.id_atracacao FROM visits x WHERE {same})) AS tonnes
FROM visits v GROUP BY {", ".join(["ano", *PLACES[:n]])}"""


PORT_YEARBOOK_SQL = f"""
WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL},
visits AS (SELECT DISTINCT CAST(year(dt_atracacao) AS INT) AS ano, {", ".join(PLACES)}, id_atracacao, cod_IMO, dt_chegada, dt_atracacao
           FROM atracacao WHERE dt_atracacao IS NOT NULL),
weights AS (SELECT id_atracacao, sum(CAST(peso_bruto AS DECIMAL(28, 6))) AS weight FROM carga GROUP BY id_atracacao)
{" UNION ALL ".join(_level_sql(*x) for x in LEVELS.items())}"""

COASTAL_TRANSIT_TIMES_SQL = f"""
WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL},
arrivals AS (SELECT DISTINCT id_atracacao, cod_IMO, cod_porto_informante, dt_chegada FROM atracacao
             WHERE id_atracacao IS NOT NULL AND cod_IMO IS NOT NULL AND cod_porto_informante IS NOT NULL AND dt_chegada IS NOT NULL),
unloaded AS (SELECT id_atracacao, cod_porto_origem, CAST(sum(CAST(peso_bruto AS DECIMAL(28, 6))) AS DOUBLE) AS tonnes
             FROM carga WHERE sentido_operacao = 'Desembarcados' GROUP BY ALL),
trips AS (
  SELECT a.*, u.cod_porto_origem, u.tonnes,
         (SELECT max(d.dt_desatracacao) FROM atracacao d WHERE d.cod_IMO = a.cod_IMO AND d.cod_porto_informante = u.cod_porto_origem
          AND d.dt_desatracacao <= a.dt_chegada) AS left_at
  FROM arrivals a JOIN unloaded u USING (id_atracacao)
  WHERE u.cod_porto_origem <> a.cod_porto_informante AND u.cod_porto_origem IN (SELECT cod_porto_informante FROM atracacao))
SELECT *, date_diff('second', left_at, dt_chegada) / 3600.0 AS transit_hours FROM trips"""
