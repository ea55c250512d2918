"""Typing the raw feeds into the stage tables atracacao and carga.

Both are single projections: every input row gives one output row, text is
copied unchanged, and values that do not parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.durations import minutes_between
from quayside.functions.parsing import (
    comma_to_dot_stripped,
    decimal_from_stripped,
    lenient_int_from_stripped,
    parse_timestamp,
    strip_space,
)
from quayside.functions.weights import net_weight
from quayside.schemas import (
    BERTHING_COLUMNS,
    CARGO_PLACEHOLDERS,
    CARGO_TEXT_COLUMNS,
    DURATIONS,
)


def normalize_berthing(calls: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """atracacao from berthing feed rows (30 columns, plus ``keep`` raw columns).

    Two projections: the first renames and parses each timestamp once, the
    second derives the six durations from the parsed values.  Spark keeps the
    two apart rather than repeat the parsing in every duration."""
    parsed = calls.select(
        *[(parse_timestamp(F.col(raw)) if is_ts else F.col(raw)).alias(name)
          for raw, name, is_ts in BERTHING_COLUMNS],
        *[F.col(k) for k in keep],
    )
    typed = [name for _, name, _ in BERTHING_COLUMNS]
    return parsed.select(
        *typed, *[minutes_between(a, b).alias(n) for n, a, b in DURATIONS], *keep
    )


def normalize_cargo(cargo: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """carga from cargo feed rows (32 columns, plus ``keep`` raw columns).

    The count and weight texts are cleaned once in a first projection; the
    second parses them and derives the net weight from the parsed gross."""
    text = [name for _, name in CARGO_TEXT_COLUMNS]
    cleaned = cargo.select(
        *[F.col(raw).alias(name) for raw, name in CARGO_TEXT_COLUMNS],
        strip_space(F.col("teu")).alias("_teu"),
        strip_space(F.col("qt_carga")).alias("_qt"),
        comma_to_dot_stripped(F.col("vl_peso_carga_bruta")).alias("_gross"),
        *[F.col(k) for k in keep],
    )
    parsed = cleaned.select(
        *text,
        lenient_int_from_stripped(F.col("_teu")).alias("qtd_TEU_movimentacao"),
        lenient_int_from_stripped(F.col("_qt")).alias("qtd_unidades_movimentadas"),
        decimal_from_stripped(F.col("_gross")).alias("peso_bruto"),
        *keep,
    )
    return parsed.select(
        *text, "qtd_TEU_movimentacao", "qtd_unidades_movimentadas", "peso_bruto",
        net_weight("tipo_acondicionamento", "estado_container", "tamanho_container", "peso_bruto")
        .alias("peso_liquido"),
        *[F.lit(None).cast("string").alias(n) for n in CARGO_PLACEHOLDERS],
        *keep,
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the same typing, used to test the plans.
# Each constant is a list of CTEs over the raw tables port_calls and
# cargo_moves; queries append their own CTEs and final SELECT.

_TS_SHAPE_SQL = "[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_DEC_SHAPE_SQL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def timestamp_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '{_TS_SHAPE_SQL}') "
            f"THEN try_strptime({c}, '%d/%m/%Y %H:%M:%S') END")


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def decimal_comma_sql(c: str) -> str:
    t = strip_sql(f"replace({c}, ',', '.')")
    return f"CASE WHEN regexp_full_match({t}, '{_DEC_SHAPE_SQL}') THEN CAST({t} AS DOUBLE) END"


def lenient_int_sql(c: str) -> str:
    t = strip_sql(c)
    v = (f"try_cast(regexp_extract({t}, '^([+-]?)', 1) || "
         f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS BIGINT)")
    return (f"CASE WHEN regexp_full_match({t}, '{_DEC_SHAPE_SQL}') "
            f"AND {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END")


def _minutes_sql(a: str, b: str) -> str:
    return f"CAST(date_diff('second', {a}, {b}) AS DOUBLE) / 60"


def _berthing_select_sql() -> str:
    cols = []
    for raw, name, is_ts in BERTHING_COLUMNS:
        cols.append(f"{timestamp_sql(raw) if is_ts else raw} AS {name}")
    return ",\n    ".join(cols)


def _durations_select_sql() -> str:
    return ",\n    ".join(f"{_minutes_sql(a, b)} AS {n}" for n, a, b in DURATIONS)


def _cargo_select_sql() -> str:
    cols = [f"{raw} AS {name}" for raw, name in CARGO_TEXT_COLUMNS]
    gross = decimal_comma_sql("vl_peso_carga_bruta")
    net = (f"CASE WHEN carga_geral_acondicionamento IS NOT NULL "
           f"AND carga_geral_acondicionamento <> 'Conteinerizada' THEN {gross} "
           f"WHEN conteiner_estado = 'Vazio' THEN 0.0 "
           f"WHEN flag_conteiner_tamanho = '20' THEN {gross} - 2.12 "
           f"WHEN flag_conteiner_tamanho = '40' THEN {gross} - 4.0 ELSE {gross} END")
    cols += [f"{lenient_int_sql('teu')} AS qtd_TEU_movimentacao",
             f"{lenient_int_sql('qt_carga')} AS qtd_unidades_movimentadas",
             f"{gross} AS peso_bruto", f"{net} AS peso_liquido"]
    cols += [f"CAST(NULL AS VARCHAR) AS {n}" for n in CARGO_PLACEHOLDERS]
    return ",\n    ".join(cols)


def typed_calls_cte(name: str, source: str) -> str:
    """CTE ``name``: the typed berthing columns of ``source``, plus file_year and published_at."""
    return f"""
{name}_typed AS (
  SELECT
    {_berthing_select_sql()},
    file_year, published_at
  FROM {source}),
{name} AS (
  SELECT *,
    {_durations_select_sql()}
  FROM {name}_typed)"""


def typed_cargo_cte(name: str, source: str) -> str:
    """CTE ``name``: the typed cargo columns of ``source``, plus file_year."""
    return f"""
{name} AS (
  SELECT
    {_cargo_select_sql()},
    file_year
  FROM {source})"""


def staged_cte(name: str, feed: str) -> str:
    """CTE ``name``: the rows of each file_year's latest edition of ``feed``."""
    return f"""
{name}_latest AS (
  SELECT file_year, max(published_at) AS latest FROM {feed} GROUP BY file_year),
{name} AS (
  SELECT f.* FROM {feed} f JOIN {name}_latest e
    ON f.file_year = e.file_year AND f.published_at = e.latest)"""


# CTEs: staged_calls (latest edition per file_year) and atracacao (typed, with file_year).
STAGED_CALLS_SQL = staged_cte("staged_calls", "port_calls") + "," + typed_calls_cte("atracacao", "staged_calls")

# CTEs: staged_cargo and carga (typed, with file_year).
STAGED_CARGO_SQL = staged_cte("staged_cargo", "cargo_moves") + "," + typed_cargo_cte("carga", "staged_cargo")

ATRACACAO_COLUMNS_SQL = ", ".join(
    [name for _, name, _ in BERTHING_COLUMNS] + [n for n, _, _ in DURATIONS]
)
CARGA_COLUMNS_SQL = ", ".join(
    [name for _, name in CARGO_TEXT_COLUMNS]
    + ["qtd_TEU_movimentacao", "qtd_unidades_movimentadas", "peso_bruto", "peso_liquido"]
    + CARGO_PLACEHOLDERS
)

# Every berthing feed row typed.
BERTHING_NORMALIZE_SQL = f"""
WITH {typed_calls_cte("typed", "port_calls")}
SELECT {ATRACACAO_COLUMNS_SQL} FROM typed"""

# Every cargo feed row typed.
CARGO_NORMALIZE_SQL = f"""
WITH {typed_cargo_cte("typed", "cargo_moves")}
SELECT {CARGA_COLUMNS_SQL} FROM typed"""

# The six durations of every berthing feed row.
BERTHING_DURATIONS_SQL = f"""
WITH {typed_calls_cte("typed", "port_calls")}
SELECT id_atracacao, {", ".join(n for n, _, _ in DURATIONS)} FROM typed"""

# Distinct timestamp texts of the berthing feed, parsed.
PARSE_TIMESTAMPS_SQL = f"""
WITH texts AS (
  SELECT DISTINCT raw FROM (
    SELECT data_chegada AS raw FROM port_calls UNION ALL SELECT data_atracacao FROM port_calls
    UNION ALL SELECT data_inicio_operacao FROM port_calls
    UNION ALL SELECT data_termino_operacao FROM port_calls
    UNION ALL SELECT data_desatracacao FROM port_calls) t
  WHERE raw IS NOT NULL)
SELECT raw, {timestamp_sql("raw")} AS parsed FROM texts"""

# Distinct gross-weight texts of the cargo feed, read as decimal-comma numbers.
PARSE_DECIMAL_COMMA_SQL = f"""
WITH texts AS (SELECT DISTINCT vl_peso_carga_bruta AS raw FROM cargo_moves WHERE vl_peso_carga_bruta IS NOT NULL)
SELECT raw, {decimal_comma_sql("raw")} AS value FROM texts"""

# Distinct count texts of the cargo feed, read as lenient integers.
PARSE_LENIENT_INT_SQL = f"""
WITH texts AS (
  SELECT DISTINCT raw FROM (SELECT teu AS raw FROM cargo_moves UNION ALL SELECT qt_carga FROM cargo_moves) t
  WHERE raw IS NOT NULL)
SELECT raw, {lenient_int_sql("raw")} AS value FROM texts"""

# Net weight of every distinct packaging, state, size and gross weight.
CARGO_NET_WEIGHT_SQL = f"""
WITH combos AS (
  SELECT DISTINCT carga_geral_acondicionamento AS tipo_acondicionamento,
         conteiner_estado AS estado_container, flag_conteiner_tamanho AS tamanho_container,
         {decimal_comma_sql("vl_peso_carga_bruta")} AS peso_bruto
  FROM cargo_moves)
SELECT *, CASE WHEN tipo_acondicionamento IS NOT NULL AND tipo_acondicionamento <> 'Conteinerizada'
               THEN peso_bruto
               WHEN estado_container = 'Vazio' THEN 0.0
               WHEN tamanho_container = '20' THEN peso_bruto - 2.12
               WHEN tamanho_container = '40' THEN peso_bruto - 4.0
               ELSE peso_bruto END AS peso_liquido
FROM combos"""
