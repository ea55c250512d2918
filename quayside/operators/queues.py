"""Queues at ports: how many vessels wait, and lie at berth, at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.normalize import STAGED_CALLS_SQL

DAY = 86_400
PORT = "cod_porto_informante"


def port_queue_daily(calls: DataFrame) -> DataFrame:
    """Per port and UTC day: the most vessels waiting and at berth at one moment, and the hours spent on each.

    A visit waits from its arrival until it berths and is at berth until it leaves;
    spans without a start or end, or that end no later than they start, are left out,
    and equal visits count once.  Days that no span touches have no row.

    The counts are swept over the moments at which they change, split at midnight:
    within a day relative to its start, so a busy port is spread over its days, and
    then from day to day over one row per port and day with a change.  Days between
    two changes repeat the count, so a long span costs nothing until the result."""
    visits = calls.select(PORT, "id_atracacao", "dt_chegada", "dt_atracacao", "dt_desatracacao").distinct()
    waits = F.coalesce(F.col("dt_chegada") < F.col("dt_atracacao"), F.lit(False)).cast("int")
    stays = F.coalesce(F.col("dt_atracacao") < F.col("dt_desatracacao"), F.lit(False)).cast("int")

    def change(at: str, waiting, berthed):
        return F.struct(F.unix_seconds(at).alias("at"), waiting.alias("waiting"), berthed.alias("berthed"))

    none = F.lit(0)
    changes = visits.select(PORT, F.inline(F.array(
        change("dt_chegada", waits, none), change("dt_atracacao", stays * 0 - waits, stays),
        change("dt_desatracacao", none, -stays)))).where("waiting != 0 OR berthed != 0")
    changes = changes.withColumn("day", F.floor(F.col("at") / DAY).cast("int"))

    # Changes at the same moment take effect together: the default frame includes them all.
    now = Window.partitionBy(PORT, "day").orderBy("at")
    kinds = ("waiting", "berthed")
    daily = changes.select("*", *[F.sum(k).over(now).alias(f"{k}_now") for k in kinds]).groupBy(PORT, "day").agg(
        (F.min("at") == F.col("day") * F.lit(DAY)).alias("from_midnight"),
        *[F.sum(k).alias(f"{k}_change") for k in kinds],
        *[F.max(f"{k}_now").alias(f"{k}_top") for k in kinds],
        *[F.sum(F.col(k) * ((F.col("day") + 1) * F.lit(DAY) - F.col("at"))).alias(f"{k}_seconds") for k in kinds])

    order = Window.partitionBy(PORT).orderBy("day")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = daily.select("*", F.lead("day").over(order).alias("next_day"),
                           *[F.coalesce(F.sum(f"{k}_change").over(earlier), F.lit(0)).alias(f"{k}_before") for k in kinds])
    after = {k: F.col(f"{k}_before") + F.col(f"{k}_change") for k in kinds}
    last = F.when((after["waiting"] > 0) | (after["berthed"] > 0), F.col("next_day") - 1).otherwise(F.col("day"))
    days = carried.select("*", F.explode(F.sequence("day", last)).alias("d"))
    same = F.col("d") == F.col("day")

    def peak(k: str):
        top = F.when(F.col("from_midnight"), F.col(f"{k}_top")).otherwise(F.greatest(F.col(f"{k}_top"), F.lit(0)))
        return F.when(same, F.col(f"{k}_before") + top).otherwise(after[k]).cast("long").alias(f"{k}_peak")

    def hours(k: str):
        seconds = F.when(same, F.col(f"{k}_before") * DAY + F.col(f"{k}_seconds")).otherwise(after[k] * DAY)
        return (seconds / F.lit(3600.0)).alias(f"{k}_hours")

    return days.select(PORT, F.date_from_unix_date("d").alias("dia"), *map(peak, kinds), *map(hours, kinds)).where(
        "waiting_peak > 0 OR berthed_peak > 0")


# Equivalent SQL (DuckDB dialect): every span counted at every moment at which one starts.
PORT_QUEUE_DAILY_SQL = f"""
WITH {STAGED_CALLS_SQL},
visits AS (SELECT DISTINCT cod_porto_informante AS port, id_atracacao, dt_chegada, dt_atracacao, dt_desatracacao FROM atracacao),
spans AS (
  SELECT port, 'w' AS kind, dt_chegada AS a, dt_atracacao AS b FROM visits WHERE dt_chegada < dt_atracacao
  UNION ALL SELECT port, 'b', dt_atracacao, dt_desatracacao FROM visits WHERE dt_atracacao < dt_desatracacao),
days AS (
  SELECT DISTINCT port, CAST(unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS DATE) AS dia
  FROM spans),
moments AS (SELECT port, dia, CAST(dia AS TIMESTAMP) AS t FROM days UNION SELECT port, CAST(a AS DATE), a FROM spans),
counts AS (
  SELECT m.port, m.dia, m.t, count_if(s.kind = 'w') AS w, count_if(s.kind = 'b') AS b
  FROM moments m LEFT JOIN spans s ON s.port = m.port AND s.a <= m.t AND m.t < s.b GROUP BY ALL),
peaks AS (SELECT port, dia, max(w) AS w, max(b) AS b FROM counts GROUP BY ALL),
within AS (
  SELECT d.port, d.dia, s.kind, date_diff('second', greatest(s.a, d.dia), least(s.b, d.dia + INTERVAL 1 DAY)) / 3600.0 AS h
  FROM days d JOIN spans s ON s.port = d.port AND s.a < d.dia + INTERVAL 1 DAY AND s.b > d.dia)
SELECT p.port AS cod_porto_informante, p.dia, p.w AS waiting_peak, p.b AS berthed_peak,
       coalesce((SELECT sum(h) FROM within x WHERE x.port = p.port AND x.dia = p.dia AND x.kind = 'w'), 0) AS waiting_hours,
       coalesce((SELECT sum(h) FROM within x WHERE x.port = p.port AND x.dia = p.dia AND x.kind = 'b'), 0) AS berthed_hours
FROM peaks p"""
