"""Traffic, cargo and waiting-time analytics over the typed tables.

Cargo analytics never multiply the cargo rows by their calls.  Cargo is first
summed per call id and grouping value (a partial aggregate that collapses a
hot call), and only those sums are joined to the call rows, which gives the
same totals as summing the joined cargo fact row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.durations import mean_minutes, total_minutes
from quayside.functions.calendar import month_index
from quayside.operators.facts import FACT_BERTHING_SELECT_SQL, FACT_CARGO_CTE_SQL, attach_calls
from quayside.operators.normalize import STAGED_CALLS_SQL, STAGED_CARGO_SQL

DEFAULT_YEARS = (2021, 2022, 2023)


def _dated(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("dt_atracacao").isNotNull())


def _year_month(col: str = "dt_atracacao") -> list[Column]:
    return [F.year(col).alias("ano"), F.month(col).alias("mes")]


def filter_years(calls: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Calls berthed in the given years: id_atracacao, dt_atracacao, ano."""
    return calls.select("id_atracacao", "dt_atracacao", F.year("dt_atracacao").alias("ano")).where(
        F.col("ano").isin(list(years))
    )


def latest_years(calls: DataFrame, n: int = 3) -> DataFrame:
    """The n latest berthing years present: ano and rank (1 = latest)."""
    years = _dated(calls).select(F.year("dt_atracacao").alias("ano")).distinct()
    top = years.orderBy(F.desc("ano")).limit(n)
    return top.select("ano", F.row_number().over(Window.orderBy(F.desc("ano"))).cast("int").alias("rank"))


def port_monthly_traffic(calls: DataFrame) -> DataFrame:
    """Per port and berthing month: calls, distinct vessels, total berth minutes, mean wait.

    The exact distinct count runs as Spark's two-phase distinct aggregate
    (first by port, month and vessel, then by port and month), so a busy port
    never gathers its vessel list in one task."""
    return _dated(calls).groupBy("cod_porto_informante", *_year_month()).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("cod_IMO").alias("vessels"),
        total_minutes("tempo_atracado").alias("tempo_atracado_total"),
        mean_minutes("tempo_espera_atracacao").alias("tempo_espera_media"),
    )


def distinct_vessels(calls: DataFrame) -> DataFrame:
    """Per port and berthing year: calls and the number of distinct vessels.

    The count is exact (a two-phase distinct aggregate), which meets any
    accuracy bound; Spark's HyperLogLog sketch has no exact mode for small groups."""
    return _dated(calls).groupBy("cod_porto_informante", F.year("dt_atracacao").alias("ano")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("cod_IMO").alias("vessels_estimate")
    )


def top_ports_by_wait(calls: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                      min_calls: int = 30, k: int = 10) -> DataFrame:
    """Per berthing year, the k ports with the longest mean wait for a berth,
    among ports with at least ``min_calls`` calls with a known wait."""
    waits = calls.where(F.col("tempo_espera_atracacao").isNotNull()).where(
        F.year("dt_atracacao").isin(list(years))
    )
    per_port = waits.groupBy(F.year("dt_atracacao").alias("ano"), "cod_porto_informante").agg(
        F.count(F.lit(1)).alias("calls_with_wait"),
        mean_minutes("tempo_espera_atracacao").alias("mean_wait_minutes"),
    ).where(F.col("calls_with_wait") >= min_calls)
    w = Window.partitionBy("ano").orderBy(F.desc("mean_wait_minutes"), F.asc("cod_porto_informante"))
    ranked = per_port.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("ano", "rank", "cod_porto_informante", "calls_with_wait", "mean_wait_minutes")


def berth_utilisation(calls: DataFrame) -> DataFrame:
    """Per berth and berthing month: calls, minutes at berth and share of the month occupied."""
    per = _dated(calls).groupBy("id_berco", *_year_month()).agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(total_minutes("tempo_atracado"), F.lit(0.0)).alias("minutes_at_berth"),
    )
    month_minutes = F.dayofmonth(F.last_day(F.make_date("ano", "mes", F.lit(1)))) * F.lit(1440.0)
    return per.withColumn("occupancy", F.col("minutes_at_berth") / month_minutes)


def vessel_turnaround(calls: DataFrame) -> DataFrame:
    """For each vessel visit with a predecessor: the hours from leaving the previous
    call to arriving for this one.  Visits are ordered per vessel by berthing
    time, then call id, arrival, unberthing and port.

    A segmented lag, so no vessel's whole history meets in one task: visits
    are ordered within (vessel, berthing day); the first visit of a day takes
    as predecessor the last visit of the vessel's previous active day, found
    by a window over one row per vessel and day."""
    # The port breaks ties between otherwise equal visits, so the order is total.
    order = ["dt_atracacao", "id_atracacao", "dt_chegada", "dt_desatracacao", "cod_porto_informante"]
    visits = calls.where(F.col("cod_IMO").isNotNull() & F.col("dt_atracacao").isNotNull()).select(
        "cod_IMO", "id_atracacao", "cod_porto_informante", "dt_chegada", "dt_atracacao", "dt_desatracacao"
    ).distinct().withColumn("_day", F.to_date("dt_atracacao"))
    in_day = Window.partitionBy("cod_IMO", "_day").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    v = visits.select(
        "*",
        F.row_number().over(in_day).alias("_n"),
        F.lag("id_atracacao").over(in_day).alias("_prev_id"),
        F.lag("cod_porto_informante").over(in_day).alias("_prev_port"),
        F.lag("dt_desatracacao").over(in_day).alias("_prev_end"),
    )
    last = visits.groupBy("cod_IMO", "_day").agg(
        F.max(F.struct(*order)).alias("_last")
    )
    by_day = Window.partitionBy("cod_IMO").orderBy("_day")
    prev_day = last.select("cod_IMO", "_day", F.lag("_last").over(by_day).alias("_prev_day"))
    firsts = v.where(F.col("_n") == 1).join(prev_day, ["cod_IMO", "_day"], "inner").select(
        "cod_IMO", "id_atracacao", "cod_porto_informante", "dt_chegada",
        F.col("_prev_day.id_atracacao").alias("_prev_id"),
        F.col("_prev_day.cod_porto_informante").alias("_prev_port"),
        F.col("_prev_day.dt_desatracacao").alias("_prev_end"),
        F.col("_prev_day").isNotNull().alias("_has"),
    )
    rest = v.where(F.col("_n") > 1).select(
        "cod_IMO", "id_atracacao", "cod_porto_informante", "dt_chegada", "_prev_id", "_prev_port", "_prev_end",
        F.lit(True).alias("_has"),
    )
    both = firsts.unionByName(rest).where("_has")
    gap = (F.unix_seconds("dt_chegada") - F.unix_seconds("_prev_end")) / F.lit(3600.0)
    return both.select("cod_IMO", "id_atracacao", "cod_porto_informante",
                       F.col("_prev_id").alias("prev_id_atracacao"), F.col("_prev_port").alias("prev_cod_porto"),
                       gap.alias("gap_hours"))


def calls_by_operation(facts: DataFrame) -> DataFrame:
    """Per berthing year and decoded operation and navigation: calls and mean stay."""
    return _dated(facts).groupBy(
        F.year("dt_atracacao").alias("ano"), "tipo_operacao", "tipo_navegacao"
    ).agg(F.count(F.lit(1)).alias("calls"), mean_minutes("tempo_estadia").alias("mean_stay_minutes"))


def wait_time_quantiles(calls: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Median and 90th percentile of waiting minutes per state and month, by nearest rank.

    Equal waits are counted first, so ranks come from running counts over
    distinct waits and no group's calls are gathered."""
    keys = ["cod_uf", "ano_atual", "mes_atual"]
    waits = calls.where(F.col("tempo_espera_atracacao").isNotNull() & F.year("dt_atracacao").isin(list(years))).groupBy(
        "cod_uf", F.date_format("dt_atracacao", "yyyy").alias("ano_atual"),
        F.date_format("dt_atracacao", "MM").alias("mes_atual"), F.col("tempo_espera_atracacao").alias("wait"),
    ).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    ranked = waits.select("*", F.sum("n").over(group.orderBy("wait")).alias("upto"), F.sum("n").over(group).alias("total"))
    at = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("wait")))
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), at(50).alias("median_wait"), at(90).alias("p90_wait"))


def port_congestion_index(calls: DataFrame, months: int = 12) -> DataFrame:
    """Per port and month, the median wait relative to that of the ``months`` months that end with it.

    Equal waits are counted per month and each count is passed on to the months
    whose window holds it.  Both medians come from running counts over distinct
    waits, so no port's calls are gathered.  The index is NULL where the longer
    median is not above 0."""
    month = F.year("dt_atracacao") * 12 + F.month("dt_atracacao") - 1
    waits = calls.where(F.col("tempo_espera_atracacao").isNotNull()).groupBy(
        "cod_porto_informante", month.alias("own"), F.col("tempo_espera_atracacao").alias("wait")).agg(F.count("*").alias("n"))
    spread = waits.withColumn("month", F.explode(F.sequence("own", F.col("own") + months - 1))).groupBy(
        "cod_porto_informante", "month", "wait").agg(
        F.sum(F.when(F.col("month") == F.col("own"), F.col("n")).otherwise(0)).alias("own"), F.sum("n").alias("trailing"))
    group = Window.partitionBy("cod_porto_informante", "month")
    ranked = spread.select("*", *(
        F.sum(c).over(window).alias(f"{c}_{name}")
        for c in ("own", "trailing") for name, window in (("upto", group.orderBy("wait")), ("total", group))))

    def median(c: str) -> Column:
        twice, total = F.col(f"{c}_upto") * 2, F.col(f"{c}_total")
        return (F.min(F.when(twice >= total, F.col("wait"))) + F.min(F.when(twice > total, F.col("wait")))) / 2

    return ranked.where("own_total > 0").groupBy("cod_porto_informante", "month").agg(
        F.sum("own").alias("calls"), median("own").alias("median_wait"), median("trailing").alias("trailing_median"),
    ).select(
        "cod_porto_informante", F.floor(F.col("month") / 12).cast("int").alias("ano"),
        (F.col("month") % 12 + 1).cast("int").alias("mes"), "calls", "median_wait", "trailing_median",
        F.when(F.col("trailing_median") > 0, F.col("median_wait") / F.col("trailing_median")).alias("congestion_index"))


# --- cargo -----------------------------------------------------------------

def cargo_sums_by_call(cargo: DataFrame, keys: Sequence, aggs: Sequence[Column],
                       calls: DataFrame) -> DataFrame:
    """Cargo sums per call id and ``keys``, each paired with every call row of its id
    (orphans once with NULL call columns)."""
    pre = cargo.groupBy("id_atracacao", *keys).agg(*aggs)
    return attach_calls(pre, calls)


def cargo_monthly_tonnage(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Per state of the call, berthing month and direction: rows, gross, net and TEU totals."""
    j = cargo_sums_by_call(cargo, ["sentido_operacao"], [
        F.count(F.lit(1)).alias("n"), F.sum("peso_bruto").alias("g"),
        F.sum("peso_liquido").alias("l"), F.sum("qtd_TEU_movimentacao").alias("t"),
    ], calls)
    return j.groupBy("cod_uf_atracacao", "ano_atracacao", "mes_atracacao", "sentido_operacao").agg(
        F.sum("n").alias("rows"), F.sum("g").alias("peso_bruto_total"),
        F.sum("l").alias("peso_liquido_total"), F.sum("t").cast("long").alias("teu_total"),
    )


def commodity_top_k(cargo: DataFrame, calls: DataFrame, k: int = 10) -> DataFrame:
    """Per berthing year, the k goods codes with the largest net tonnage.

    Tonnage is summed as decimals, so equal totals tie whatever the order of the rows."""
    j = cargo_sums_by_call(cargo.where(F.col("cod_mercadoria").isNotNull()), ["cod_mercadoria"],
                           [F.sum(F.col("peso_liquido").cast("decimal(28,6)")).alias("l")], calls)
    totals = j.where(F.col("ano_atracacao").isNotNull()).groupBy("ano_atracacao", "cod_mercadoria").agg(
        F.sum("l").alias("peso_liquido_total")
    ).where(F.col("peso_liquido_total").isNotNull())
    w = Window.partitionBy("ano_atracacao").orderBy(F.desc("peso_liquido_total"), F.asc("cod_mercadoria"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("ano_atracacao", "rank", "cod_mercadoria", F.col("peso_liquido_total").cast("double").alias("peso_liquido_total"))


def cargo_handling_rate(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Gross tonnes moved per hour of operation, per port and berthing month.

    Cargo is summed per call id first, so a call's hours count once, and as
    decimals, so totals do not depend on the order of the rows.  Calls
    without an operation time above 0 or without weighed cargo are left out."""
    weights = cargo.groupBy("id_atracacao").agg(F.sum(F.col("peso_bruto").cast("decimal(28,6)")).alias("weight")).where("weight IS NOT NULL")
    tonnes, hours = F.sum("weight").cast("double"), total_minutes("tempo_operacao") / 60
    return _dated(calls).where("tempo_operacao > 0").join(weights, "id_atracacao").groupBy(
        "cod_porto_informante", *_year_month()).agg(
        F.count("*").alias("calls"), tonnes.alias("tonnes"), hours.alias("hours"), (tonnes / hours).alias("tonnes_per_hour"))


def route_flows(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Cargo rows and gross tonnage per origin, destination and berthing year."""
    j = cargo_sums_by_call(cargo, ["cod_porto_origem", "cod_porto_destino"],
                           [F.count(F.lit(1)).alias("n"), F.sum("peso_bruto").alias("g")], calls)
    return j.groupBy("cod_porto_origem", "cod_porto_destino", "ano_atracacao").agg(
        F.sum("n").alias("rows"), F.sum("g").alias("peso_bruto_total")
    )


def container_teu_monthly(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Containerised cargo per port and berthing month: rows, TEU, boxes, empty rows and share."""
    boxes = cargo.where(F.col("tipo_acondicionamento") == "Conteinerizada")
    j = cargo_sums_by_call(boxes, [], [
        F.count(F.lit(1)).alias("n"), F.sum("qtd_TEU_movimentacao").alias("t"),
        F.sum("qtd_unidades_movimentadas").alias("b"),
        F.count(F.when(F.col("estado_container") == "Vazio", 1)).alias("e"),
    ], calls)
    g = j.groupBy("cod_porto_atracacao", "ano_atracacao", "mes_atracacao").agg(
        F.sum("n").alias("rows"), F.sum("t").cast("long").alias("teu"),
        F.sum("b").cast("long").alias("boxes"), F.sum("e").cast("long").alias("empty_rows"),
    )
    return g.withColumn("empty_share", F.col("empty_rows") / F.col("rows"))


def cargo_tonnage_yoy(cargo: DataFrame, calls: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Monthly net tonnage per state against the same month a year earlier."""
    j = cargo_sums_by_call(cargo, [], [F.sum("peso_liquido").alias("l")], calls)
    m = j.where(F.col("ano_atracacao").isin(list(years)) & F.col("cod_uf_atracacao").isNotNull()).groupBy(
        "cod_uf_atracacao", "ano_atracacao", "mes_atracacao"
    ).agg(F.sum("l").alias("peso_liquido_total"))
    w = Window.partitionBy("cod_uf_atracacao").orderBy("_idx").rangeBetween(-12, -12)
    m = m.withColumn("_idx", month_index("ano_atracacao", "mes_atracacao")).withColumn(
        "prior_total", F.max("peso_liquido_total").over(w))
    ratio = F.when(F.col("prior_total") != 0,
                   (F.col("peso_liquido_total") - F.col("prior_total")) / F.col("prior_total"))
    return m.select("cod_uf_atracacao", "ano_atracacao", "mes_atracacao", "peso_liquido_total",
                    "prior_total", ratio.alias("change_ratio"))


def call_cargo_summary(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per call: its cargo rows and gross, net and TEU totals (0 rows and NULL
    totals for a call without cargo).  Cargo is summed per call id before the
    join, so a call carrying a large share of the cargo is one row by then."""
    sums = cargo.groupBy(F.col("id_atracacao").alias("_id")).agg(
        F.count(F.lit(1)).alias("cargo_rows"), F.sum("peso_bruto").alias("peso_bruto_total"),
        F.sum("peso_liquido").alias("peso_liquido_total"),
        F.sum("qtd_TEU_movimentacao").cast("long").alias("teu_total"),
    )
    c = calls.select("id_atracacao", "cod_porto_informante", "dt_atracacao")
    j = c.join(sums, c["id_atracacao"] == sums["_id"], "left")
    return j.select("id_atracacao", "cod_porto_informante", "dt_atracacao",
                    F.coalesce("cargo_rows", F.lit(0)).cast("long").alias("cargo_rows"),
                    "peso_bruto_total", "peso_liquido_total", "teu_total")


def commodity_berth_time(cargo: DataFrame, calls: DataFrame) -> DataFrame:
    """Per berthing year and goods code: the calls carrying that code and their mean
    time at berth in minutes (non-NULL values, NULL if none).

    Cargo is reduced to distinct (call id, goods code) pairs before the join,
    so a call with many cargo rows of one code counts once and a hot call
    is a handful of rows by the time it meets the calls."""
    pairs = cargo.where(F.col("cod_mercadoria").isNotNull()).select(
        F.col("id_atracacao").alias("_id"), "cod_mercadoria").distinct()
    c = _dated(calls).select("id_atracacao", F.year("dt_atracacao").alias("ano"), "tempo_atracado")
    j = pairs.join(c, pairs["_id"] == c["id_atracacao"], "inner")
    return j.groupBy("ano", "cod_mercadoria").agg(
        F.count(F.lit(1)).alias("calls"), mean_minutes("tempo_atracado").alias("mean_berth_minutes")
    )


def port_rank_monthly(calls: DataFrame) -> DataFrame:
    """Per berthing month, each port's rank by calls (1 = busiest, ties by port code)
    and its rank in the previous calendar month (NULL when it had no calls then).

    Ranking partitions by month, whose rows are ports, so no partition grows
    with the call volume."""
    per = _dated(calls).groupBy(*_year_month(), "cod_porto_informante").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("ano", "mes").orderBy(F.desc("calls"), F.asc("cod_porto_informante"))
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    idx = month_index("ano", "mes")
    prev = ranked.select(F.col("cod_porto_informante").alias("_p"), (idx + 1).alias("_idx"),
                         F.col("rank").alias("prev_rank"))
    out = ranked.join(prev, (F.col("cod_porto_informante") == F.col("_p")) & (idx == F.col("_idx")), "left")
    return out.select("ano", "mes", "cod_porto_informante", "calls", "rank", "prev_rank")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the feeds, used to test the plans.

def _secs(c: str) -> str:
    return f"CAST(round({c} * 60) AS BIGINT)"


def _mean_sql(c: str) -> str:
    return f"CAST(sum({_secs(c)}) AS DOUBLE) / (count({c}) * 60.0)"


def _total_sql(c: str) -> str:
    return f"CAST(sum({_secs(c)}) AS DOUBLE) / 60"


_YM = "CAST(year(dt_atracacao) AS INTEGER) AS ano, CAST(month(dt_atracacao) AS INTEGER) AS mes"

PORT_MONTHLY_TRAFFIC_SQL = f"""
WITH {STAGED_CALLS_SQL}
SELECT cod_porto_informante, {_YM}, count(*) AS calls, count(DISTINCT cod_IMO) AS vessels,
       {_total_sql('tempo_atracado')} AS tempo_atracado_total,
       {_mean_sql('tempo_espera_atracacao')} AS tempo_espera_media
FROM atracacao WHERE dt_atracacao IS NOT NULL GROUP BY ALL"""

DISTINCT_VESSELS_SQL = f"""
WITH {STAGED_CALLS_SQL}
SELECT cod_porto_informante, CAST(year(dt_atracacao) AS INTEGER) AS ano, count(*) AS calls,
       count(DISTINCT cod_IMO) AS vessels_estimate
FROM atracacao WHERE dt_atracacao IS NOT NULL GROUP BY ALL"""

TOP_PORTS_BY_WAIT_SQL = f"""
WITH {STAGED_CALLS_SQL},
per AS (
  SELECT CAST(year(dt_atracacao) AS INTEGER) AS ano, cod_porto_informante, count(*) AS calls_with_wait,
         {_mean_sql('tempo_espera_atracacao')} AS mean_wait_minutes
  FROM atracacao WHERE tempo_espera_atracacao IS NOT NULL AND year(dt_atracacao) IN (2021, 2022, 2023)
  GROUP BY ALL HAVING count(*) >= 30),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano ORDER BY mean_wait_minutes DESC,
                                    cod_porto_informante ASC) AS INTEGER) AS rank FROM per)
SELECT ano, rank, cod_porto_informante, calls_with_wait, mean_wait_minutes FROM ranked WHERE rank <= 10"""

BERTH_UTILISATION_SQL = f"""
WITH {STAGED_CALLS_SQL},
per AS (
  SELECT id_berco, {_YM}, count(*) AS calls,
         coalesce({_total_sql('tempo_atracado')}, 0.0) AS minutes_at_berth
  FROM atracacao WHERE dt_atracacao IS NOT NULL GROUP BY ALL)
SELECT *, minutes_at_berth / (day(last_day(make_date(ano, mes, 1))) * 1440.0) AS occupancy FROM per"""

VESSEL_TURNAROUND_SQL = f"""
WITH {STAGED_CALLS_SQL},
visits AS (
  SELECT DISTINCT cod_IMO, id_atracacao, cod_porto_informante, dt_chegada, dt_atracacao, dt_desatracacao
  FROM atracacao WHERE cod_IMO IS NOT NULL AND dt_atracacao IS NOT NULL),
o AS (
  SELECT *, lag(id_atracacao) OVER w AS prev_id_atracacao, lag(cod_porto_informante) OVER w AS prev_cod_porto,
         lag(dt_desatracacao) OVER w AS prev_end, row_number() OVER w AS rn
  FROM visits
  WINDOW w AS (PARTITION BY cod_IMO ORDER BY dt_atracacao ASC NULLS FIRST, id_atracacao ASC NULLS FIRST,
               dt_chegada ASC NULLS FIRST, dt_desatracacao ASC NULLS FIRST, cod_porto_informante ASC NULLS FIRST))
SELECT cod_IMO, id_atracacao, cod_porto_informante, prev_id_atracacao, prev_cod_porto,
       CAST(date_diff('second', prev_end, dt_chegada) AS DOUBLE) / 3600 AS gap_hours
FROM o WHERE rn > 1"""

CALLS_BY_OPERATION_SQL = f"""
WITH {STAGED_CALLS_SQL},
fact AS (SELECT {FACT_BERTHING_SELECT_SQL} FROM atracacao)
SELECT CAST(year(dt_atracacao) AS INTEGER) AS ano, tipo_operacao, tipo_navegacao, count(*) AS calls,
       {_mean_sql('tempo_estadia')} AS mean_stay_minutes
FROM fact WHERE dt_atracacao IS NOT NULL GROUP BY ALL"""

_FACT = f"WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL},{FACT_CARGO_CTE_SQL}"

CARGO_MONTHLY_TONNAGE_SQL = f"""
{_FACT}
SELECT cod_uf_atracacao, ano_atracacao, mes_atracacao, sentido_operacao, count(*) AS rows,
       sum(peso_bruto) AS peso_bruto_total, sum(peso_liquido) AS peso_liquido_total,
       CAST(sum(qtd_TEU_movimentacao) AS BIGINT) AS teu_total
FROM fact_cargo GROUP BY ALL"""

COMMODITY_TOP_K_SQL = f"""
{_FACT},
t AS (
  SELECT ano_atracacao, cod_mercadoria, sum(peso_liquido) AS peso_liquido_total FROM fact_cargo
  WHERE ano_atracacao IS NOT NULL AND cod_mercadoria IS NOT NULL GROUP BY ALL
  HAVING sum(peso_liquido) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ano_atracacao ORDER BY peso_liquido_total DESC,
                                        cod_mercadoria ASC) AS INTEGER) AS rank FROM t)
SELECT ano_atracacao, rank, cod_mercadoria, peso_liquido_total FROM r WHERE rank <= 10"""

ROUTE_FLOWS_SQL = f"""
{_FACT}
SELECT cod_porto_origem, cod_porto_destino, ano_atracacao, count(*) AS rows, sum(peso_bruto) AS peso_bruto_total
FROM fact_cargo GROUP BY ALL"""

CONTAINER_TEU_MONTHLY_SQL = f"""
{_FACT}
SELECT cod_porto_atracacao, ano_atracacao, mes_atracacao, count(*) AS rows,
       CAST(sum(qtd_TEU_movimentacao) AS BIGINT) AS teu, CAST(sum(qtd_unidades_movimentadas) AS BIGINT) AS boxes,
       count(*) FILTER (WHERE estado_container = 'Vazio') AS empty_rows,
       CAST(count(*) FILTER (WHERE estado_container = 'Vazio') AS DOUBLE) / count(*) AS empty_share
FROM fact_cargo WHERE tipo_acondicionamento = 'Conteinerizada' GROUP BY ALL"""

CARGO_TONNAGE_YOY_SQL = f"""
{_FACT},
m AS (
  SELECT cod_uf_atracacao, ano_atracacao, mes_atracacao, sum(peso_liquido) AS peso_liquido_total
  FROM fact_cargo WHERE ano_atracacao IN (2021, 2022, 2023) AND cod_uf_atracacao IS NOT NULL GROUP BY ALL)
SELECT m.cod_uf_atracacao, m.ano_atracacao, m.mes_atracacao, m.peso_liquido_total, p.peso_liquido_total AS prior_total,
       CASE WHEN p.peso_liquido_total <> 0
            THEN (m.peso_liquido_total - p.peso_liquido_total) / p.peso_liquido_total END AS change_ratio
FROM m LEFT JOIN m p ON p.cod_uf_atracacao = m.cod_uf_atracacao AND p.ano_atracacao = m.ano_atracacao - 1
  AND p.mes_atracacao = m.mes_atracacao"""

CALL_CARGO_SUMMARY_SQL = f"""
WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL},
sums AS (
  SELECT id_atracacao, count(*) AS cargo_rows, sum(peso_bruto) AS peso_bruto_total,
         sum(peso_liquido) AS peso_liquido_total, CAST(sum(qtd_TEU_movimentacao) AS BIGINT) AS teu_total
  FROM carga GROUP BY id_atracacao)
SELECT a.id_atracacao, a.cod_porto_informante, a.dt_atracacao, coalesce(s.cargo_rows, 0) AS cargo_rows,
       s.peso_bruto_total, s.peso_liquido_total, s.teu_total
FROM atracacao a LEFT JOIN sums s ON a.id_atracacao = s.id_atracacao"""

PORT_RANK_MONTHLY_SQL = f"""
WITH {STAGED_CALLS_SQL},
per AS (
  SELECT {_YM}, cod_porto_informante, count(*) AS calls FROM atracacao WHERE dt_atracacao IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano, mes ORDER BY calls DESC, cod_porto_informante ASC)
                 AS INTEGER) AS rank FROM per)
SELECT r.ano, r.mes, r.cod_porto_informante, r.calls, r.rank, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.cod_porto_informante = r.cod_porto_informante
  AND p.ano * 12 + p.mes = r.ano * 12 + r.mes - 1"""

COMMODITY_BERTH_TIME_SQL = f"""
WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL},
pairs AS (SELECT DISTINCT id_atracacao, cod_mercadoria FROM carga WHERE cod_mercadoria IS NOT NULL)
SELECT CAST(year(a.dt_atracacao) AS INTEGER) AS ano, p.cod_mercadoria, count(*) AS calls,
       {_mean_sql('a.tempo_atracado')} AS mean_berth_minutes
FROM pairs p JOIN atracacao a ON p.id_atracacao = a.id_atracacao
WHERE a.dt_atracacao IS NOT NULL
GROUP BY ALL"""

PORT_CONGESTION_INDEX_SQL = f"""
WITH {STAGED_CALLS_SQL},
waits AS (SELECT cod_porto_informante, year(dt_atracacao) * 12 + month(dt_atracacao) - 1 AS m, tempo_espera_atracacao AS wait
          FROM atracacao WHERE tempo_espera_atracacao IS NOT NULL),
own AS (SELECT cod_porto_informante, m, count(*) AS calls, median(wait) AS median_wait FROM waits GROUP BY ALL),
both_medians AS (
  SELECT o.cod_porto_informante, o.m, o.calls, o.median_wait, median(w.wait) AS trailing_median
  FROM own o JOIN waits w ON w.cod_porto_informante = o.cod_porto_informante AND w.m BETWEEN o.m - 11 AND o.m GROUP BY ALL)
SELECT cod_porto_informante, CAST(m // 12 AS INTEGER) AS ano, CAST(m % 12 + 1 AS INTEGER) AS mes, calls, median_wait,
       trailing_median, CASE WHEN trailing_median > 0 THEN median_wait / trailing_median END AS congestion_index
FROM both_medians"""

CARGO_HANDLING_RATE_SQL = f"""
WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL},
weights AS (SELECT id_atracacao, sum(CAST(peso_bruto AS DECIMAL(28, 6))) AS weight FROM carga GROUP BY id_atracacao)
SELECT cod_porto_informante, CAST(year(dt_atracacao) AS INTEGER) AS ano, CAST(month(dt_atracacao) AS INTEGER) AS mes,
       count(*) AS calls, CAST(sum(weight) AS DOUBLE) AS tonnes, sum(round(tempo_operacao * 60)) / 60 / 60 AS hours,
       CAST(sum(weight) AS DOUBLE) / (sum(round(tempo_operacao * 60)) / 60 / 60) AS tonnes_per_hour
FROM atracacao JOIN weights USING (id_atracacao)
WHERE dt_atracacao IS NOT NULL AND tempo_operacao > 0 AND weight IS NOT NULL
GROUP BY ALL"""
