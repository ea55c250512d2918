"""Monthly wait-time report and its building blocks.

All large work is one partial aggregate over the calls, keyed by
municipality, state, year and month.  Map-side combining collapses hot ports
before the shuffle, so everything after it (the region lookup, the year
filter, the year-earlier comparison) runs over a table sized by towns times
months, not by calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.calendar import month_index, month_text, year_text
from quayside.functions.durations import minutes_to_seconds
from quayside.operators.normalize import STAGED_CALLS_SQL

DEFAULT_YEARS = (2021, 2022, 2023)
STATE_REGION = ("cod_uf", "regiao_hidrografica")
REPORT_ORDER = ("ano_atual", "mes_atual", "cod_uf", "regiao_hidrografica")


def month_sums(group: Sequence, calls: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Calls, waiting seconds and seconds at berth per group of calls."""
    return calls.groupBy(*group).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(minutes_to_seconds("tempo_espera_atracacao")).alias("wait_s"),
        F.sum(minutes_to_seconds("tempo_atracado")).alias("berth_s"),
        *extra,
    )


def _berthing_month(calls: DataFrame) -> list[Column]:
    return [F.year("dt_atracacao").alias("ano"), F.month("dt_atracacao").alias("mes")]


def state_region_months(
    calls: DataFrame,
    years: Sequence[int] | None = DEFAULT_YEARS,
) -> DataFrame:
    """Monthly totals per state and region: cod_uf, regiao_hidrografica, ano, mes
    (ints), qtd_atracacoes, wait_s and berth_s (summed whole seconds).

    Calls without a berthing time form no group.  A call's region is the
    smallest region among all given calls, dated or not, with its municipality
    and state (NULL equal to NULL).  ``years`` filters berthing years (None keeps all)."""
    # Region is a grouping key rather than a min() so the large aggregate stays
    # a hash aggregate; a town has few regions, so the output barely grows.
    pre = month_sums(
        ["municipio", "cod_uf", F.col("regiao_hidrografica").alias("region"),
         *_berthing_month(calls)],
        calls,
    )
    town = Window.partitionBy("municipio", "cod_uf")
    pre = pre.withColumn("regiao_hidrografica", F.min("region").over(town))
    dated = pre.where(F.col("ano").isNotNull())
    if years is not None:
        dated = dated.where(F.col("ano").isin(list(years)))
    return dated.groupBy(*STATE_REGION, "ano", "mes").agg(
        F.sum("calls").alias("qtd_atracacoes"),
        F.sum("wait_s").alias("wait_s"),
        F.sum("berth_s").alias("berth_s"),
    )


def port_months(calls: DataFrame, years: Sequence[int] | None = DEFAULT_YEARS) -> DataFrame:
    """Monthly totals per reporting port: cod_porto_informante, ano, mes,
    qtd_atracacoes, wait_s, berth_s.  Partial aggregation absorbs a hot port."""
    dated = calls.where(F.col("dt_atracacao").isNotNull())
    if years is not None:
        dated = dated.where(F.year("dt_atracacao").isin(list(years)))
    return month_sums(["cod_porto_informante", *_berthing_month(dated)], dated).withColumnRenamed(
        "calls", "qtd_atracacoes"
    )


def _minutes(col: str) -> Column:
    return F.col(col) / F.lit(60.0)


def monthly_totals(calls: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Monthly call count, total waiting and total berth minutes per state and region."""
    m = state_region_months(calls, years)
    return m.select(
        "cod_uf", "regiao_hidrografica",
        year_text("ano").alias("ano_atual"), month_text("mes").alias("mes_atual"),
        "qtd_atracacoes",
        _minutes("wait_s").alias("tempo_espera_atracacao"),
        _minutes("berth_s").alias("tempo_atracado"),
    )


def with_prior_year(monthly: DataFrame, keys: Sequence[str], divisor: str = "current") -> DataFrame:
    """Attach the same month a year earlier for the same keys (NULL equal to NULL).

    ``monthly`` has ``keys``, int ``ano`` and ``mes`` and ``qtd_atracacoes``.
    A missing month stays missing: the frame covers exactly twelve months back.
    The window partitions by the keys, whose rows are months, so each
    partition holds at most twelve rows per year."""
    idx = "_month_index"
    w = Window.partitionBy(*keys).orderBy(idx).rangeBetween(-12, -12)
    prior = F.max("qtd_atracacoes").over(w)
    out = monthly.withColumn(idx, month_index("ano", "mes")).withColumn("_prior", prior)
    has_prior = F.col("_prior").isNotNull()
    diff = F.col("qtd_atracacoes") - F.col("_prior")
    base = F.col("qtd_atracacoes") if divisor == "current" else F.col("_prior")
    return (
        out.withColumn("ano_anterior", F.when(has_prior, year_text(F.col("ano") - 1)))
        .withColumn("mes_comparacao", F.when(has_prior, month_text("mes")))
        .withColumn("qtd_atracacoes_periodo_anterior", F.col("_prior"))
        .withColumn("diferenca", diff)
        .withColumn("variacao_percentual", diff.cast("double") / base.cast("double"))
        .drop(idx, "_prior")
    )


def report_columns(keys: Sequence[str]) -> list[Column]:
    return [
        *[F.col(k) for k in keys],
        year_text("ano").alias("ano_atual"),
        month_text("mes").alias("mes_atual"),
        F.col("qtd_atracacoes"),
        _minutes("wait_s").alias("tempo_espera_atracacao"),
        _minutes("berth_s").alias("tempo_atracado"),
        F.col("ano_anterior"), F.col("mes_comparacao"),
        F.col("qtd_atracacoes_periodo_anterior"), F.col("diferenca"), F.col("variacao_percentual"),
    ]


def wait_report(
    calls: DataFrame,
    years: Sequence[int] | None = DEFAULT_YEARS,
    states: Sequence[str] | None = None,
    divisor: str = "current",
) -> DataFrame:
    """The monthly wait-time report per state and region, compared with the same
    month a year earlier.

    ``calls`` is atracacao.  Years filter before the comparison, so the earliest
    chosen year has no prior.  ``states`` keeps only those state codes, after the
    aggregate and before the comparison.  ``divisor`` is ``current`` (the
    difference over this month's count) or ``prior`` (over last year's)."""
    m = state_region_months(calls, years)
    if states is not None:
        m = m.where(F.col("cod_uf").isin(list(states)))
    return with_prior_year(m, STATE_REGION, divisor).select(*report_columns(STATE_REGION))


def wait_report_by_port(calls: DataFrame, years: Sequence[int] | None = DEFAULT_YEARS) -> DataFrame:
    """The wait-time report per reporting port instead of per state."""
    m = port_months(calls, years)
    return with_prior_year(m, ["cod_porto_informante"]).select(
        *report_columns(["cod_porto_informante"])
    )


def prior_year_month(calls: DataFrame, years: Sequence[int] | None = DEFAULT_YEARS) -> DataFrame:
    """Each monthly state-region row with its same month a year earlier."""
    return wait_report(calls, years).select(
        "cod_uf", "regiao_hidrografica", "ano_atual", "mes_atual", "qtd_atracacoes",
        "ano_anterior", "mes_comparacao", "qtd_atracacoes_periodo_anterior",
    )


def lag_rows(report: DataFrame, offset: int = 12) -> DataFrame:
    """Replace the comparison with the row ``offset`` places earlier in one global
    ordering of the monthly rows, whatever its state.

    This is the literal reading of a twelve-row lag; it is right only for a
    single series.  The window has no partition key, so it runs in one task; its
    input is the monthly report (states times months), never the calls."""
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_ORDER])
    prior_n = F.lag("qtd_atracacoes", offset).over(w)
    diff = F.col("qtd_atracacoes") - F.col("qtd_atracacoes_periodo_anterior")
    return (
        report.withColumn("ano_anterior", F.lag("ano_atual", offset).over(w))
        .withColumn("mes_comparacao", F.lag("mes_atual", offset).over(w))
        .withColumn("qtd_atracacoes_periodo_anterior", prior_n)
        .withColumn("diferenca", diff)
        .withColumn("variacao_percentual", diff.cast("double") / F.col("qtd_atracacoes").cast("double"))
    )


def wait_report_twelve_rows(calls: DataFrame, years: Sequence[int] | None = DEFAULT_YEARS) -> DataFrame:
    """The report with the comparison taken twelve rows back in one global order."""
    return lag_rows(wait_report(calls, years))


def wait_report_name_joins(
    calls: DataFrame,
    locations: DataFrame,
    ports: DataFrame,
    years: Sequence[int] | None = DEFAULT_YEARS,
) -> DataFrame:
    """The report with municipality-only and port-only dimension joins and a twelve-row lag.

    Each call counts once per matching location row times once per matching
    port row, so a town name or port in two states counts its calls twice.
    Calls are first summed per municipality, port and month (a partial
    aggregate), then multiplied out against the dimensions, which never
    multiplies the calls themselves."""
    dated = calls.where(F.col("dt_atracacao").isNotNull())
    if years is not None:
        dated = dated.where(F.year("dt_atracacao").isin(list(years)))
    pre = month_sums(["municipio", "cod_porto_informante", *_berthing_month(dated)], dated)
    port_rows = ports.groupBy("cod_porto_informante").agg(F.count(F.lit(1)).alias("port_rows"))
    loc = locations.select(
        F.col("municipio").alias("loc_municipio"), "cod_uf", "regiao_hidrografica"
    )
    joined = (
        pre.join(loc, pre["municipio"] == loc["loc_municipio"], "left")
        .join(port_rows, "cod_porto_informante", "left")
        .withColumn("_k", F.coalesce(F.col("port_rows"), F.lit(1)))
    )
    m = joined.groupBy(*STATE_REGION, "ano", "mes").agg(
        F.sum(F.col("calls") * F.col("_k")).alias("qtd_atracacoes"),
        F.sum(F.col("wait_s") * F.col("_k")).alias("wait_s"),
        F.sum(F.col("berth_s") * F.col("_k")).alias("berth_s"),
    )
    report = m.select(
        "cod_uf", "regiao_hidrografica",
        year_text("ano").alias("ano_atual"), month_text("mes").alias("mes_atual"),
        "qtd_atracacoes",
        _minutes("wait_s").alias("tempo_espera_atracacao"),
        _minutes("berth_s").alias("tempo_atracado"),
    )
    return lag_rows(report)


def report_preview(report: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` report rows in chronological order with their position.

    The sort-and-limit runs as a per-partition top-n followed by one merge of
    ``n`` rows per partition."""
    order = [F.col(c).asc_nulls_first() for c in REPORT_ORDER]
    top = report.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *report.columns
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over port_calls, used to test the plans.


_SECONDS = "CAST(round({c} * 60) AS BIGINT)"


def _monthly_sql(year_filter: str) -> str:
    return f"""
town_region AS (
  SELECT municipio, cod_uf, min(regiao_hidrografica) AS regiao_hidrografica
  FROM atracacao GROUP BY municipio, cod_uf),
monthly AS (
  SELECT a.cod_uf, r.regiao_hidrografica,
         year(a.dt_atracacao) AS ano, month(a.dt_atracacao) AS mes,
         count(*) AS qtd_atracacoes,
         CAST(sum({_SECONDS.format(c='a.tempo_espera_atracacao')}) AS DOUBLE) / 60 AS tempo_espera_atracacao,
         CAST(sum({_SECONDS.format(c='a.tempo_atracado')}) AS DOUBLE) / 60 AS tempo_atracado
  FROM atracacao a JOIN town_region r
    ON a.municipio IS NOT DISTINCT FROM r.municipio AND a.cod_uf IS NOT DISTINCT FROM r.cod_uf
  WHERE a.dt_atracacao IS NOT NULL {year_filter}
  GROUP BY ALL)"""


# Monthly totals per state and region over all berthing years.
MONTHLY_TOTALS_SQL = f"""
WITH {STAGED_CALLS_SQL},
{_monthly_sql("")}
SELECT cod_uf, regiao_hidrografica, lpad(CAST(ano AS VARCHAR), 4, '0') AS ano_atual,
       lpad(CAST(mes AS VARCHAR), 2, '0') AS mes_atual, qtd_atracacoes,
       tempo_espera_atracacao, tempo_atracado
FROM monthly"""


def wait_report_sql(years=DEFAULT_YEARS, states=None, divisor: str = "current") -> str:
    """The wait-time report in DuckDB SQL, with the same options as ``wait_report``."""
    year_list = ", ".join(str(int(y)) for y in years)
    state_filter = ""
    if states is not None:
        state_filter = "WHERE m.cod_uf IN (" + ", ".join("'" + s.replace("'", "''") + "'" for s in states) + ")"
    base = "m.qtd_atracacoes" if divisor == "current" else "p.qtd_atracacoes"
    return f"""
WITH {STAGED_CALLS_SQL},
{_monthly_sql(f"AND year(a.dt_atracacao) IN ({year_list})")},
chosen AS (SELECT * FROM monthly m {state_filter})
SELECT m.cod_uf, m.regiao_hidrografica,
       lpad(CAST(m.ano AS VARCHAR), 4, '0') AS ano_atual,
       lpad(CAST(m.mes AS VARCHAR), 2, '0') AS mes_atual,
       m.qtd_atracacoes, m.tempo_espera_atracacao, m.tempo_atracado,
       lpad(CAST(p.ano AS VARCHAR), 4, '0') AS ano_anterior,
       lpad(CAST(p.mes AS VARCHAR), 2, '0') AS mes_comparacao,
       p.qtd_atracacoes AS qtd_atracacoes_periodo_anterior,
       m.qtd_atracacoes - p.qtd_atracacoes AS diferenca,
       CAST(m.qtd_atracacoes - p.qtd_atracacoes AS DOUBLE) / {base} AS variacao_percentual
FROM chosen m LEFT JOIN chosen p
  ON p.cod_uf IS NOT DISTINCT FROM m.cod_uf
 AND p.regiao_hidrografica IS NOT DISTINCT FROM m.regiao_hidrografica
 AND p.ano = m.ano - 1 AND p.mes = m.mes"""


# The wait-time report for 2021-2023.
WAIT_REPORT_SQL = wait_report_sql()

WAIT_REPORT_STATE_SQL = wait_report_sql(states=["QL"])
WAIT_REPORT_PRIOR_DIVISOR_SQL = wait_report_sql(divisor="prior")

PRIOR_YEAR_MONTH_SQL = f"""
SELECT cod_uf, regiao_hidrografica, ano_atual, mes_atual, qtd_atracacoes, ano_anterior, mes_comparacao,
       qtd_atracacoes_periodo_anterior FROM ({WAIT_REPORT_SQL}) r"""

YOY_DIFFERENCE_SQL = f"""
SELECT cod_uf, regiao_hidrografica, ano_atual, mes_atual, diferenca FROM ({WAIT_REPORT_SQL}) r"""

YOY_RATIO_SQL = f"""
SELECT cod_uf, regiao_hidrografica, ano_atual, mes_atual, variacao_percentual FROM ({WAIT_REPORT_SQL}) r"""

_ORDER_SQL = ("ano_atual ASC NULLS FIRST, mes_atual ASC NULLS FIRST, cod_uf ASC NULLS FIRST, "
              "regiao_hidrografica ASC NULLS FIRST")

REPORT_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_ORDER_SQL}) AS INTEGER) AS position, *
  FROM ({WAIT_REPORT_SQL}) r) p
WHERE position <= 5"""


def _lag_sql(base: str) -> str:
    return f"""
SELECT cod_uf, regiao_hidrografica, ano_atual, mes_atual, qtd_atracacoes, tempo_espera_atracacao,
       tempo_atracado,
       lag(ano_atual, 12) OVER w AS ano_anterior, lag(mes_atual, 12) OVER w AS mes_comparacao,
       lag(qtd_atracacoes, 12) OVER w AS qtd_atracacoes_periodo_anterior,
       qtd_atracacoes - lag(qtd_atracacoes, 12) OVER w AS diferenca,
       CAST(qtd_atracacoes - lag(qtd_atracacoes, 12) OVER w AS DOUBLE) / qtd_atracacoes AS variacao_percentual
FROM ({base}) b
WINDOW w AS (ORDER BY {_ORDER_SQL})"""


LAG_12_ROWS_SQL = _lag_sql(f"""
SELECT cod_uf, regiao_hidrografica, ano_atual, mes_atual, qtd_atracacoes, tempo_espera_atracacao,
       tempo_atracado FROM ({WAIT_REPORT_SQL}) r""")

WAIT_REPORT_NAME_JOINS_SQL = f"""
WITH {STAGED_CALLS_SQL},
loc AS (SELECT DISTINCT municipio, cod_uf, nome_uf, regiao_hidrografica FROM atracacao),
port AS (SELECT DISTINCT cod_porto_informante, cod_uf FROM atracacao),
joined AS (
  SELECT l.cod_uf, l.regiao_hidrografica, a.dt_atracacao, a.tempo_espera_atracacao, a.tempo_atracado
  FROM atracacao a
  LEFT JOIN loc l ON a.municipio = l.municipio
  LEFT JOIN port p ON a.cod_porto_informante = p.cod_porto_informante
  WHERE year(a.dt_atracacao) IN (2021, 2022, 2023)),
base AS (
  SELECT cod_uf, regiao_hidrografica, strftime(dt_atracacao, '%Y') AS ano_atual,
         strftime(dt_atracacao, '%m') AS mes_atual, count(*) AS qtd_atracacoes,
         CAST(sum({_SECONDS.format(c='tempo_espera_atracacao')}) AS DOUBLE) / 60 AS tempo_espera_atracacao,
         CAST(sum({_SECONDS.format(c='tempo_atracado')}) AS DOUBLE) / 60 AS tempo_atracado
  FROM joined GROUP BY ALL)
{_lag_sql("SELECT * FROM base")}"""

WAIT_REPORT_BY_PORT_SQL = f"""
WITH {STAGED_CALLS_SQL},
m AS (
  SELECT cod_porto_informante, year(dt_atracacao) AS ano, month(dt_atracacao) AS mes, count(*) AS qtd_atracacoes,
         CAST(sum({_SECONDS.format(c='tempo_espera_atracacao')}) AS DOUBLE) / 60 AS tempo_espera_atracacao,
         CAST(sum({_SECONDS.format(c='tempo_atracado')}) AS DOUBLE) / 60 AS tempo_atracado
  FROM atracacao WHERE year(dt_atracacao) IN (2021, 2022, 2023) GROUP BY ALL)
SELECT m.cod_porto_informante, lpad(CAST(m.ano AS VARCHAR), 4, '0') AS ano_atual,
       lpad(CAST(m.mes AS VARCHAR), 2, '0') AS mes_atual, m.qtd_atracacoes,
       m.tempo_espera_atracacao, m.tempo_atracado,
       lpad(CAST(p.ano AS VARCHAR), 4, '0') AS ano_anterior, lpad(CAST(p.mes AS VARCHAR), 2, '0') AS mes_comparacao,
       p.qtd_atracacoes AS qtd_atracacoes_periodo_anterior, m.qtd_atracacoes - p.qtd_atracacoes AS diferenca,
       CAST(m.qtd_atracacoes - p.qtd_atracacoes AS DOUBLE) / m.qtd_atracacoes AS variacao_percentual
FROM m LEFT JOIN m p ON p.cod_porto_informante = m.cod_porto_informante AND p.ano = m.ano - 1 AND p.mes = m.mes"""

FILTER_YEARS_SQL = f"""
WITH {STAGED_CALLS_SQL}
SELECT id_atracacao, dt_atracacao, CAST(year(dt_atracacao) AS INTEGER) AS ano
FROM atracacao WHERE year(dt_atracacao) IN (2021, 2022, 2023)"""

LATEST_YEARS_SQL = f"""
WITH {STAGED_CALLS_SQL},
y AS (SELECT DISTINCT CAST(year(dt_atracacao) AS INTEGER) AS ano FROM atracacao WHERE dt_atracacao IS NOT NULL)
SELECT ano, CAST(row_number() OVER (ORDER BY ano DESC) AS INTEGER) AS rank FROM y ORDER BY ano DESC LIMIT 3"""


# Snapshots of the report for 2024-01-31 (2021-2023) and 2024-02-05 (rerun with 2022-2023).
SNAPSHOT_SINK_SQL = f"""
SELECT *, 2024 AS year, 1 AS month, 31 AS day FROM ({wait_report_sql((2021, 2022, 2023))}) a
UNION ALL
SELECT *, 2024 AS year, 2 AS month, 5 AS day FROM ({wait_report_sql((2022, 2023))}) b"""
