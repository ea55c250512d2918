"""Runs of lines that occur earlier in the corpus, found with a suffix array over line ids.

The corpus is one long sequence of lines.  Prefix doubling ranks the suffixes by
their first 1, 2, 4, ... lines; a suffix whose beginning is unique takes no part
in later rounds, so the work shrinks with the repeats that are left.  Suffixes of
equal rank form an interval of the suffix array whose longest common prefix has
at least that many lines.  All but the first suffix of an interval begin a copy.
Runs of other lengths are compared by the ranks of the two overlapping halves that
cover them.  Copies that are long enough add up to the maximal repeated runs of at
least that length.  Copies are deleted; the first occurrence of every run stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import text as T
from quayside.session import work_folder


def _written(spark: SparkSession, table: DataFrame) -> DataFrame:
    folder = work_folder(spark, "line-ranks")
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def _tag(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def _intervals(suffixes: DataFrame, *rank: str) -> DataFrame:
    """The first suffix of each group of equal ``rank`` that has more than one."""
    place = F.struct("doc", "tag", "at")
    return suffixes.groupBy(*rank).agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        ~F.col("first").eqNullSafe(F.col("last"))).drop("last")


def rank_levels(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> list[DataFrame]:
    """For 1, 2, 4, ... lines: the suffixes whose first so many lines occur elsewhere too.

    Columns: ``doc`` (the key), ``tag`` (names a document by key and text), ``at``
    (line number), ``rank`` and ``copied`` (those lines occur earlier).  Equal
    beginnings have equal ranks, and ranks are in the order of the beginnings."""
    copied = (~F.col("first").eqNullSafe(F.struct("doc", "tag", "at"))).alias("copied")
    lines = docs.select(F.col(key).alias("doc"), _tag(key, text).alias("tag"),
                        F.posexplode(F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line))).alias("at", "rank"))
    levels = [_written(spark, lines.join(_intervals(lines, "rank"), "rank").select("doc", "tag", "at", "rank", copied).distinct())]
    while not levels[-1].isEmpty():
        now, step = levels[-1].drop("copied"), 1 << (len(levels) - 1)
        later = now.select("tag", (F.col("at") - step).alias("at"), F.col("rank").alias("next"))
        pairs = now.join(later, ["tag", "at"])
        order = _written(spark, _intervals(pairs, "rank", "next").orderBy("rank", "next").select(
            "rank", "next", "first", F.monotonically_increasing_id().alias("joined")))
        levels.append(_written(spark, pairs.join(order, ["rank", "next"]).select(
            "doc", "tag", "at", F.col("joined").alias("rank"), copied)))
    return levels[:-1]


def copied_runs(spark: SparkSession, levels: list[DataFrame]) -> DataFrame:
    """The longest run of 1, 2, 4, ... lines at each line that also starts at an earlier one: ``tag``, ``at`` and ``lines``."""
    runs = spark.createDataFrame([], "tag long, at int, lines int")
    for k, level in enumerate(levels):
        runs = runs.union(level.where("copied").select("tag", "at", F.lit(1 << k)))
    return runs.groupBy("tag", "at").agg(F.max("lines").alias("lines"))


def least_runs(lengths: list[int], least: int) -> set[tuple[int, int]]:
    """First line and end of the shortest runs of ``least`` characters that begin or end at each line.

    A longer run is the union of those within it."""
    sizes = np.cumsum([0, *lengths])
    lines = np.arange(len(lengths))
    end = np.searchsorted(sizes, sizes[:-1] + least)
    begin = np.searchsorted(sizes, sizes[1:] - least, "right") - 1
    fits = end <= len(lengths)
    return {*zip(lines[fits].tolist(), end[fits].tolist()), *zip(begin[begin >= 0].tolist(), (lines[begin >= 0] + 1).tolist())}


def copied_least_runs(spark: SparkSession, levels: list[DataFrame], docs: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """The runs of ``least_runs`` that also start at an earlier line, without those of 1, 2, 4, ... lines: ``tag``, ``at`` and ``lines``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "text"):
            found = [(tag, a, b - a, (b - a).bit_length() - 1)
                     for tag, value in zip(batch.column("tag").to_pylist(), batch.column("text").to_pylist()) if value is not None
                     for a, b in least_runs(list(map(len, value.split("\n"))), least) if (b - a) & (b - a - 1)]
            columns = list(zip(*found)) or [()] * 4
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["tag", "at", "lines", "level"])

    if len(levels) < 2:
        return spark.createDataFrame([], "tag long, at int, lines int")
    ranks = None
    for k, level in enumerate(levels[1:], 1):
        part = level.select("doc", "tag", "at", "rank", F.lit(k).alias("level"))
        ranks = part if ranks is None else ranks.union(part)
    runs = docs.select(_tag(key, text).alias("tag"), F.col(text).alias("text")).mapInArrow(cut, "tag long, at int, lines int, level int")
    half = (F.col("at") + F.col("lines") - F.expr("shiftleft(1, level)")).alias("half")
    later = ranks.select("tag", "level", F.col("at").alias("half"), F.col("rank").alias("next"))
    ranked = _written(spark, runs.select("*", half).join(ranks, ["tag", "level", "at"]).join(later, ["tag", "level", "half"]).select(
        "doc", "tag", "at", "lines", "rank", "next"))
    same = ["lines", "rank", "next"]
    return ranked.join(_intervals(ranked, *same), same).where(
        ~F.col("first").eqNullSafe(F.struct("doc", "tag", "at"))).select("tag", "at", "lines")


def delete_copies(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                  least: int = 40) -> DataFrame:
    """All rows with ``text`` freed of line runs copied from earlier, and the numbers of ``lines`` and ``deleted`` lines.

    Earlier means a smaller key, or further up in the same text.  A run counts
    from ``least`` characters on, over all its lines, so short lines that many
    texts share by chance stay unless they are part of a longer copy.  Rows that agree in key and text
    are one document and get the same result.  A NULL text stays NULL with 0 lines;
    input columns named ``lines`` or ``deleted`` are replaced."""
    levels = rank_levels(spark, docs, key, text)
    runs = copied_runs(spark, levels).union(copied_least_runs(spark, levels, docs, key, text, least))
    by_doc = runs.groupBy("tag").agg(F.collect_set(F.struct("at", "lines")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "_text"):
            out, totals, deleted = [], [], []
            for value, found in zip(batch.column("_text").to_pylist(), batch.column("_runs").to_pylist()):
                lines = [] if value is None else value.split("\n")
                gone = np.zeros(len(lines) + 1, np.int64)
                sizes = np.cumsum([0, *map(len, lines)])
                for run in found or ():
                    a, b = run["at"], run["at"] + run["lines"]
                    if sizes[b] - sizes[a] >= least:
                        gone[a] += 1
                        gone[b] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                totals.append(len(lines))
                deleted.append(int(gone.sum()))
                out.append("\n".join(x for x, g in zip(lines, gone.tolist()) if not g) if deleted[-1] else value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(out, pa.string()), pa.array(totals, pa.int32()), pa.array(deleted, pa.int32())],
                ["_row", "_text", "_lines", "_deleted"])

    kept = [c for c in docs.columns if c not in (text, "lines", "deleted")]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(text).alias("_text"), _tag(key, text).alias("tag"))
    kind = rows.schema["_row"].dataType.simpleString()
    done = (
        rows.join(by_doc, "tag", "left").select("_row", "_text", F.col("runs").alias("_runs"))
        .mapInArrow(cut, f"_row {kind}, _text string, _lines int, _deleted int")
    )
    order = [c for c in docs.columns if c in kept or c == text]
    flat = done.select("_row.*", F.col("_text").alias(text), F.col("_lines").alias("lines"), F.col("_deleted").alias("deleted"))
    return flat.select(*order, "lines", "deleted")
