"""Incremental typing and monthly totals of berthing rows as files land.

Both jobs read the berthing feed's Parquet files from a landing folder as a
file stream and keep their progress in a checkpoint folder, so a stopped job
restarts where it left off: the file sink's commit log makes the typed rows
exactly-once, and the monthly totals are rebuilt from persisted aggregation
state and written by replacing the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.durations import minutes_to_seconds
from quayside.operators.normalize import (
    ATRACACAO_COLUMNS_SQL,
    STAGED_CALLS_SQL,
    normalize_berthing,
    typed_calls_cte,
)
from quayside.schemas import BERTHING_RAW

RAW_CALLS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BERTHING_RAW]
    + [T.StructField("file_year", T.IntegerType()), T.StructField("published_at", T.TimestampType())]
)


def berthing_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The berthing rows of every Parquet file in ``landing``, as they arrive."""
    reader = spark.readStream.schema(RAW_CALLS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def start_typed_intake(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       max_files: int | None = None) -> StreamingQuery:
    """Type newly landed berthing rows and append them to the Parquet table ``sink``.

    Runs until the files present at start are processed (available-now
    trigger); run it again to pick up later files."""
    typed = normalize_berthing(berthing_stream(spark, landing, max_files), keep=["file_year", "published_at"])
    return (typed.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def monthly_state_counts(rows: DataFrame) -> DataFrame:
    """Per edition (file_year, published_at), berthing month and state: calls and
    waiting seconds.  The state grows with editions, months and states, not rows."""
    typed = normalize_berthing(rows, keep=["file_year", "published_at"]).where(F.col("dt_atracacao").isNotNull())
    return typed.groupBy(
        "file_year", "published_at", F.year("dt_atracacao").alias("ano"),
        F.month("dt_atracacao").alias("mes"), "cod_uf",
    ).agg(F.count(F.lit(1)).alias("calls"),
          F.sum(minutes_to_seconds("tempo_espera_atracacao")).alias("wait_s"))


def current_totals(counts: DataFrame) -> DataFrame:
    """Monthly totals per state over each file_year's latest edition only."""
    latest = counts.groupBy(F.col("file_year").alias("_fy")).agg(F.max("published_at").alias("_pub"))
    cur = counts.join(latest, (F.col("file_year") == F.col("_fy")) & (F.col("published_at") == F.col("_pub")),
                      "left_semi")
    return cur.groupBy("ano", "mes", "cod_uf").agg(
        F.sum("calls").cast("long").alias("qtd_atracacoes"),
        (F.sum("wait_s") / F.lit(60.0)).alias("tempo_espera_atracacao"),
    )


def start_monthly_totals(spark: SparkSession, landing: str, result: str, checkpoint: str,
                         max_files: int | None = None) -> StreamingQuery:
    """Keep the monthly call totals per state in ``result`` up to date as rows land.

    The streaming aggregate keeps one row per edition, month and state in its
    state store; after every micro-batch the current totals (latest edition per
    year) replace the result table, which makes a replayed batch harmless."""
    counts = monthly_state_counts(berthing_stream(spark, landing, max_files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        current_totals(batch).write.mode("overwrite").parquet(result)

    return (counts.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# Equivalent SQL (DuckDB dialect): every feed row typed, with its file year and publication.
STREAM_BERTHING_INTAKE_SQL = f"""
WITH {typed_calls_cte("typed", "port_calls")}
SELECT {ATRACACAO_COLUMNS_SQL}, file_year, timezone('UTC', published_at) AS published_at FROM typed"""

# Equivalent SQL (DuckDB dialect): monthly calls and waiting minutes per state over the stage.
STREAM_MONTHLY_TOTALS_SQL = f"""
WITH {STAGED_CALLS_SQL}
SELECT CAST(year(dt_atracacao) AS INTEGER) AS ano, CAST(month(dt_atracacao) AS INTEGER) AS mes, cod_uf,
       count(*) AS qtd_atracacoes,
       CAST(sum(CAST(round(tempo_espera_atracacao * 60) AS BIGINT)) AS DOUBLE) / 60 AS tempo_espera_atracacao
FROM atracacao WHERE dt_atracacao IS NOT NULL GROUP BY ALL"""
