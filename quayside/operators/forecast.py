"""Forecasting how long a call waits for a berth from what is known at its arrival.

The model is a table of typical waits: the median of all calls learnt from, of each
port, and of each port, operation and navigation type.  A median of few calls is
drawn towards the one above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN = ("cod_porto_informante", "tipo_operacao", "tipo_navegacao")
#: How many calls the wider median weighs as much as, for a port and for its kinds of call.
PORT_PULL, KIND_PULL = 5, 200
#: Medians are exact to this part of the calls' rank order, with bounded memory per group.
PRECISION = 10_000


def learn_waits(calls: DataFrame) -> DataFrame:
    """Typical waits in minutes from calls of the past: ``level`` 0 (all calls), 1 (port) or 2 (port and kind of call),
    the level's columns, ``calls`` and ``wait``.  Calls without a waiting time are left out."""
    def medians(*keys: str) -> DataFrame:
        return waited.groupBy(*keys).agg(F.count("*").alias("calls"),
                                         F.percentile_approx("tempo_espera_atracacao", 0.5, PRECISION).alias("wait"))

    waited = calls.where("tempo_espera_atracacao IS NOT NULL")
    every = medians()
    ports = _drawn(medians(KNOWN[0]).withColumn("above", F.lit(every.first()["wait"])), PORT_PULL)
    above = ports.select(F.col(KNOWN[0]).alias("_port"), F.col("wait").alias("above"))
    kinds = medians(*KNOWN)
    kinds = _drawn(kinds.join(above, F.equal_null(KNOWN[0], "_port")), KIND_PULL)
    levels = [df.select(F.lit(i).alias("level"), *[(F.col(k) if j < n else F.lit(None)).cast("string").alias(k) for j, k in enumerate(KNOWN)],
                        "calls", "wait") for i, (df, n) in enumerate(((every, 0), (ports, 1), (kinds, 3)))]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def _drawn(medians: DataFrame, pull: int) -> DataFrame:
    wait: Column = (F.col("calls") * F.col("wait") + pull * F.col("above")) / (F.col("calls") + pull)
    return medians.withColumn("wait", wait)


def forecast_waits(calls: DataFrame, model: DataFrame) -> DataFrame:
    """``calls`` with ``previsao_espera``, the minutes each will wait by a ``learn_waits`` model.

    A call of a kind that the model does not know gets its port's wait, and one of
    an unknown port that of all calls; a model without calls says 0."""
    every = model.where("level = 0").select(F.max("wait")).first()[0] or 0.0

    def typical(level: int, keys: tuple[str, ...]) -> DataFrame:
        return model.where(F.col("level") == level).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("wait").alias(f"_wait{level}"))

    out = calls
    for level, keys in ((1, KNOWN[:1]), (2, KNOWN)):
        same = F.lit(True)
        for k in keys:
            same = same & F.equal_null(k, f"_{k}")
        out = out.join(typical(level, keys), same, "left").drop(*[f"_{k}" for k in keys])
    return out.withColumn("previsao_espera", F.coalesce("_wait2", "_wait1", F.lit(float(every)))).drop("_wait1", "_wait2")
