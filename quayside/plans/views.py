"""SQL access: every stage, warehouse and report table as a named view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.normalize import STAGED_CALLS_SQL, STAGED_CARGO_SQL
from quayside.operators.report import WAIT_REPORT_SQL
from quayside.plans.warehouse import WAREHOUSE_BUILD_SQL, read_warehouse
from quayside.sources.published import read_current

STAGE_TABLES = ("atracacao", "carga")


def stored_tables(spark: SparkSession, stage_root: str, warehouse_root: str) -> dict[str, DataFrame]:
    """The current contents of the two stage and six warehouse tables, by name."""
    stage = {name: read_current(spark, f"{stage_root.rstrip('/')}/{name}") for name in STAGE_TABLES}
    return stage | read_warehouse(spark, warehouse_root)


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each table, such as those of ``stored_tables``, as a view of its name; return the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


# Equivalent SQL (DuckDB dialect): the row count of every registered view.
SQL_VIEWS_SQL = f"""
WITH {STAGED_CALLS_SQL},{STAGED_CARGO_SQL}
SELECT 'atracacao' AS view_name, (SELECT count(*) FROM atracacao) AS rows
UNION ALL SELECT 'carga', (SELECT count(*) FROM carga)
UNION ALL SELECT * FROM ({WAREHOUSE_BUILD_SQL}) w
UNION ALL SELECT 'tempo_espera', (SELECT count(*) FROM ({WAIT_REPORT_SQL}) r)"""
