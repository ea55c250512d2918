"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import work_folder


def _toward_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest among the node and its neighbours.

    With ``larger_only`` that is done for the larger neighbours of every node,
    otherwise for a node and its smaller neighbours."""
    both = edges.union(edges.select("b", "a")) if larger_only else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a")
    if larger_only:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    linked = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return linked.where("a <> b").distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node with an edge.

    ``edges`` has two ``long`` columns; loops and repeated edges do no harm.
    Alternating star contractions, whose number grows with the logarithm of the
    graph; each round is written to the shared work folder."""
    a, b = edges.columns
    current, before = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b"), None
    while True:
        folder = work_folder(spark, "components")
        _toward_smallest(_toward_smallest(current, True), False).write.parquet(folder)
        current = spark.read.schema("a long, b long").parquet(folder)
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return current.select("a", "b").union(current.select("b", "b").distinct()).toDF("node", "component")
