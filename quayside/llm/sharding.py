"""Uniform shuffle of a table into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the
multivariate hypergeometric law that a uniform shuffle of all rows follows (the
communication matrix).  Rows are then permuted within their partition, dealt
out by those counts, and permuted again within their shard.  Every assignment
of rows to shards of the given sizes is equally likely, and no task ever sees
more than a partition or a piece of a shard.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import work_folder


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls taken from ``good`` + ``bad`` are good.

    Inverts the distribution outwards from its most likely value, which takes
    about as many steps as its standard deviation at any population size."""
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    chose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    up = down = math.exp(chose(good, mode) + chose(bad, draws - mode) - chose(good + bad, draws))
    left, above, below = rng.random() - up, mode, mode
    while left > 0 and (above < high or below > low):
        if above < high:
            up *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= up
            if left <= 0:
                return above
        if below > low:
            down *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= down
            if left <= 0:
                return below
    return mode


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition (of ``rows[i]`` rows) sends to each shard.

    Column sums differ by one at most; row sums are ``rows``."""
    rng, total = random.Random(seed), sum(rows)
    room = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = []
    for n in rows:
        rest, sent = sum(room), []
        for free in room:
            sent.append(hypergeometric(rng, free, rest - free, n - sum(sent)))
            rest -= free
        room = [free - k for free, k in zip(room, sent)]
        matrix.append(sent)
    return matrix


def uniform_shards(spark: SparkSession, rows: DataFrame, shards: int = 16, seed: int = 7,
                   piece_rows: int = 10_000) -> DataFrame:
    """All rows with their ``shard`` (0 to ``shards`` - 1) and gapless ``slot`` in it.

    Shard sizes differ by one row at most.  ``rows`` is written once to the
    shared work folder, so that a task that runs again sees the same rows in the
    same partition; pass only the columns that are needed.  Repeated rows are
    rows of their own, NULLs are kept, an empty table gives an empty result, and
    input columns named ``shard`` or ``slot`` are replaced."""
    folder = work_folder(spark, "shards")
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rows.select(F.struct(*kept).alias("row"), F.monotonically_increasing_id().alias("at")).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("part", F.shiftright("at", 33))

    counts = sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect())
    total = sum(n for _, n in counts)
    ends = []
    for (part, _), sent in zip(counts, communication_matrix([n for _, n in counts], shards, seed)):
        ends.append((part, [sum(sent[: j + 1]) for j in range(shards)]))
    matrix = spark.createDataFrame(ends, "part long, ends array<long>")

    local = Window.partitionBy("part").orderBy(F.xxhash64("at", F.lit(seed)), "at")
    pieces = max(1, total // shards // piece_rows)
    dealt = (
        placed.withColumn("rank", F.row_number().over(local))
        .join(matrix, "part")
        .select("row", "at", F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("shard"),
                F.xxhash64("at", F.lit(seed + 1)).alias("draw"))
        .withColumn("piece", F.pmod("draw", F.lit(pieces)))
    )
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "piece").orderBy("draw", "at")
    return (
        dealt.withColumn("nth", F.row_number().over(within))
        .join(offsets, ["shard", "piece"])
        .select("row.*", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"))
    )
