"""How each publication of yearly files changed the wait-time report.

The calls are summed once, per edition, town and month.  An edition's sums count
from its publication until the next edition of its year, and the report's figures
after every publication are running sums of what came and went.  All but the first
step therefore run over towns, months and editions, never over calls.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.calendar import month_text, year_text
from quayside.operators.normalize import normalize_berthing
from quayside.operators.report import DEFAULT_YEARS, STATE_REGION, month_sums, report_columns, with_prior_year

KEYS = (*STATE_REGION, "ano", "mes")
SUMS = ("calls", "wait_s", "waits", "berth_s", "berths")


def edition_months(feed: DataFrame) -> DataFrame:
    """Sums of all editions of the berthing feed per edition, town, region and berthing month (NULL if undated).

    ``waits`` and ``berths`` count the calls with a waiting time and a time at berth."""
    calls = normalize_berthing(feed, keep=["file_year", "published_at"])
    return month_sums(
        ["file_year", "published_at", F.struct("municipio", "cod_uf").alias("town"), F.col("regiao_hidrografica").alias("region"),
         F.year("dt_atracacao").alias("ano"), F.month("dt_atracacao").alias("mes")],
        calls, [F.count("tempo_espera_atracacao").alias("waits"), F.count("tempo_atracado").alias("berths")])


def _next(keys: Sequence[str], at: str) -> Column:
    """The next value of ``at`` for the same keys: the end of what starts at a row, NULL if it lasts."""
    return F.lead(at).over(Window.partitionBy(*keys).orderBy(at))


def _comings_and_goings(rows: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Rows that count from ``since`` until ``until`` as changes ``at`` both moments, summed per key and moment."""
    change = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))
    moved = rows.select(*keys, *sums, F.inline(F.array(change("since", 1), change("until", -1)))).where("at IS NOT NULL")
    return moved.groupBy(*keys, "at").agg(*[F.sum(F.coalesce(s, F.lit(0)) * F.col("sign")).alias(s) for s in sums])


def town_regions(months: DataFrame) -> DataFrame:
    """Each town's smallest region among the calls published by then, from ``since`` until ``until``.

    ``months`` has ``town``, ``region``, ``since`` and ``until``."""
    marks = _comings_and_goings(months.select("town", "region", "since", "until", F.lit(1).alias("n")), ["town", "region"], ["n"])
    grid = marks.select("town", "at").distinct().join(marks.select("town", "region").distinct(), "town")
    marked = grid.unionByName(marks, allowMissingColumns=True).groupBy("town", "region", "at").agg(F.sum("n").alias("n"))
    held = F.sum("n").over(Window.partitionBy("town", "region").orderBy("at"))
    regions = marked.withColumn("held", held).groupBy("town", "at").agg(F.min(F.when(F.col("held") > 0, F.col("region"))).alias("region"))
    return regions.select("town", "region", F.col("at").alias("since"), _next(["town"], "at").alias("until"))


def report_history(months: DataFrame, years: Sequence[int] | None = DEFAULT_YEARS) -> DataFrame:
    """Every state of every row of the report: its key, its sums from ``since`` until ``until``, and those before.

    ``months`` is ``edition_months``.  A key that a publication leaves without calls has a row with 0 calls."""
    editions = months.select("file_year", "published_at").distinct()
    editions = editions.withColumn("until", _next(["file_year"], "published_at"))
    valid = months.join(editions, ["file_year", "published_at"]).withColumnRenamed("published_at", "since")
    regions = town_regions(valid).select("town", F.col("region").alias("regiao_hidrografica"), F.col("since").alias("_a"), F.col("until").alias("_b"))
    dated = valid.where(F.col("ano").isNotNull() if years is None else F.col("ano").isin(list(years)))
    overlap = (F.col("_b").isNull() | (F.col("since") < F.col("_b"))) & (F.col("until").isNull() | (F.col("_a") < F.col("until")))
    placed = dated.join(regions, "town").where(overlap).select(
        F.col("town.cod_uf").alias("cod_uf"), "regiao_hidrografica", "ano", "mes", *SUMS,
        F.greatest("since", "_a").alias("since"), F.least("until", "_b").alias("until"))
    moved = _comings_and_goings(placed, KEYS, SUMS)
    order = Window.partitionBy(*KEYS).orderBy("at")
    now = moved.select(*KEYS, "at", *[F.sum(s).over(order).alias(s) for s in SUMS])
    states = now.select(*KEYS, F.col("at").alias("since"), F.lead("at").over(order).alias("until"), "calls",
                        F.when(F.col("waits") > 0, F.col("wait_s")).alias("wait_s"),
                        F.when(F.col("berths") > 0, F.col("berth_s")).alias("berth_s"))
    order = Window.partitionBy(*KEYS).orderBy("since")
    return states.select("*", *[F.lag(s).over(order).alias(f"prev_{s}") for s in ("calls", "wait_s", "berth_s")])


def report_revisions(history: DataFrame) -> DataFrame:
    """Report rows that a publication added, withdrew or changed, with their figures after and before.

    ``history`` is ``report_history``."""
    before, after = F.coalesce("prev_calls", F.lit(0)), F.col("calls")
    differs = (before != after) | ~F.equal_null("wait_s", "prev_wait_s") | ~F.equal_null("berth_s", "prev_berth_s")
    change = F.when(before == 0, "added").when(after == 0, "withdrawn").otherwise("changed")
    figures = [("qtd_atracacoes", "calls", 1), ("tempo_espera_atracacao", "wait_s", 60.0), ("tempo_atracado", "berth_s", 60.0)]
    there = {"": after > 0, "prev_": before > 0}
    return history.where(differs).select(
        F.col("since").alias("published_at"), *STATE_REGION, year_text("ano").alias("ano_atual"), month_text("mes").alias("mes_atual"),
        change.alias("change"),
        *[F.when(there[p], F.col(p + s) if unit == 1 else F.col(p + s) / F.lit(unit)).alias(p + name)
          for p in ("", "prev_") for name, s, unit in figures])


def report_as_of(history: DataFrame, published_at: dt.datetime) -> DataFrame:
    """The wait-time report as it followed from the rows published by a moment."""
    at = F.lit(published_at)
    rows = history.where((F.col("since") <= at) & (F.col("until").isNull() | (at < F.col("until"))) & (F.col("calls") > 0))
    return with_prior_year(rows.withColumnRenamed("calls", "qtd_atracacoes"), STATE_REGION).select(*report_columns(STATE_REGION))
