"""Both facts stored by berthing year, from stage tables stored by call id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.facts import FACT_CARGO_CTE_SQL, fact_berthing, fact_cargo
from quayside.operators.normalize import STAGED_CALLS_SQL, STAGED_CARGO_SQL
from quayside.schemas import ATRACACAO, ATRACACOES_FATO, CARGA, CARGAS_FATO
from quayside.sources.layout import read_by_key, read_years, store_by_key, store_by_year
from quayside.sources.sinks import conform, run_together

YEAR = "ano_atracacao"
FACTS = {
    "atracacoes_fato": T.StructType([*ATRACACOES_FATO.fields, T.StructField(YEAR, T.IntegerType())]),
    "cargas_fato": CARGAS_FATO,
}


def store_stage(calls: DataFrame, cargo: DataFrame, root: str, buckets: int | None = None) -> None:
    """Replace atracacao and carga under ``root``, each in buckets by call id."""
    run_together({
        "atracacao": lambda: store_by_key(conform(calls, ATRACACAO), f"{root}/atracacao", "id_atracacao", buckets),
        "carga": lambda: store_by_key(conform(cargo, CARGA), f"{root}/carga", "id_atracacao", buckets),
    })


def store_facts(spark: SparkSession, root: str) -> None:
    """Replace both facts under ``root``, a folder per berthing year, from the tables of ``store_stage``."""
    calls, cargo = read_by_key(spark, {f"{root}/atracacao": ATRACACAO, f"{root}/carga": CARGA})
    frames = {
        "atracacoes_fato": fact_berthing(calls).withColumn(YEAR, F.year("dt_atracacao")),
        "cargas_fato": fact_cargo(cargo, calls),
    }
    run_together({name: (lambda name=name, df=df: store_by_year(conform(df, FACTS[name]), f"{root}/{name}", YEAR))
                  for name, df in frames.items()})


def read_fact(spark: SparkSession, root: str, name: str, years: list[int] | None = None) -> DataFrame:
    """One of the stored facts; with ``years``, only the folders of these berthing years are read."""
    return read_years(spark, f"{root}/{name}", FACTS[name], YEAR, years)


def yearly_facts(spark: SparkSession, calls: DataFrame, cargo: DataFrame, root: str) -> DataFrame:
    """Store stage and facts; return table_name, ano_atracacao and rows.

    Calls without a berthing time, and cargo without such a call, count under a NULL year."""
    store_stage(calls, cargo, root)
    store_facts(spark, root)
    counts = [read_fact(spark, root, name).groupBy(YEAR).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), YEAR, "rows") for name in FACTS]
    return counts[0].unionAll(counts[1])


# Equivalent SQL (DuckDB dialect): rows of both facts per berthing year.
YEARLY_FACTS_SQL = f"""
WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL},{FACT_CARGO_CTE_SQL}
SELECT 'atracacoes_fato' AS table_name, CAST(year(dt_atracacao) AS INTEGER) AS ano_atracacao, count(*) AS rows
FROM atracacao GROUP BY ALL
UNION ALL SELECT 'cargas_fato', ano_atracacao, count(*) FROM fact_cargo GROUP BY ALL"""
