"""Hard negatives for embedding training, found by a vertical scan of branch and bound.

Vectors lie in blocks, one dimension after the other.  For every anchor a block is read
dimension by dimension, those first in which the anchor is largest.  What the unread
dimensions can still add to a score lies between the sums of their least and greatest
contributions in the block, so most rows are ruled out after a few dimensions; the rest
are scored exactly.

Anchors are a stated set of rows; they meet the blocks in chunks, so a task holds one
block and one chunk at a time, whatever the number of rows or how many share a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import work_folder

#: Rows of a block, and anchors of a chunk.
BLOCK, CHUNK = 4096, 256
#: Dimensions read between two looks at the bounds.
STEP = 8


def whole_vectors(rows: DataFrame, id: str, label: str | Column, vector: str, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector`` as whole numbers, ``floor(scale * x)`` for every component.

    Rows with a NULL id, label or vector or a component that is NULL or not finite are
    left out.  Rows of one id count once; should they differ, the least is taken."""
    x = lambda v: v.cast("double")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(x(v)) < float("inf")))
    usable = rows.select(F.col(id).alias("id"), (F.col(label) if isinstance(label, str) else label).cast("long").alias("label"),
                         F.when(finite, F.transform(vector, lambda v: F.floor(x(v) * scale))).alias("vector"))
    return usable.dropna().groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Dimensions by rows; shorter vectors end in zeros."""
    at = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    sizes, flat = np.diff(at), vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((int(sizes.max(initial=0)), len(sizes)), np.int64)
    out[np.arange(at[-1]) - np.repeat(at[:-1], sizes), np.repeat(np.arange(len(sizes)), sizes)] = flat
    return out


def _packed(rows: DataFrame, size: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows packed ``size`` at a time: ``ids``, ``labels``, the vectors' ``matrix`` and lists of ``extra`` columns."""
    kinds = {c: rows.schema[c].dataType.simpleString() for c in extra}

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                part = batch.slice(begin, size)
                column = lambda c: part.column(c).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
                lists = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(c)) for c in extra]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([column("id")]), pa.array([column("label")]), pa.array([_matrix(part.column("vector")).tobytes()]), *lists],
                    ["ids", "labels", "matrix", *extra])

    return rows.select("id", "label", "vector", *extra).mapInArrow(
        packed, ", ".join(["ids binary, labels binary, matrix binary", *[f"{c} array<{k}>" for c, k in kinds.items()]]))


class Scan:
    """A block's columns, read in the order that suits one anchor."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.least, self.most = (matrix.min(1), matrix.max(1)) if matrix.size else (np.zeros(len(matrix), np.int64),) * 2

    def survivors(self, anchor: np.ndarray, rows: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """The ``rows`` that are never ruled out, with their exact scores.

        ``keep(low, high)`` says which rows may matter if their scores lie between the two."""
        n = min(len(anchor), len(self.matrix))
        order = np.argsort(-np.abs(anchor[:n]), kind="stable")
        a = anchor[order]
        ends = a * self.least[order], a * self.most[order]
        low, high = (np.append(np.cumsum(np.choose(which, ends)[::-1])[::-1], 0) for which in (ends[0] > ends[1], ends[0] <= ends[1]))
        score = np.zeros(len(rows), np.int64)
        for i in range(0, n, STEP):
            dims = order[i: i + STEP]
            score = score + a[i: i + STEP] @ self.matrix[dims[:, None], rows]
            j = min(i + STEP, n)
            alive = keep(score + low[j], score + high[j])
            rows, score = rows[alive], score[alive]
        return rows, score


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, the smallest id first among equals."""
    return np.lexsort((ids, -scores))[:n]


def _top(n: int):
    """Rows that may be among the ``n`` highest scores."""
    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= np.partition(low, -n)[-n] if len(low) > n else np.ones(len(low), bool)
    return keep


def _scanned(spark: SparkSession, blocks: DataFrame, chunks: DataFrame, find, columns: dict[str, str]) -> DataFrame:
    """``find(anchor id, label, vector, extra, block ids, labels, scan)`` for every anchor and block; it gives rows of ``columns``.

    Each block is one partition's work: chunks are copied to every block."""
    n = blocks.count()
    extra = [c for c in chunks.columns if c not in ("ids", "labels", "matrix")]
    places = blocks.select(F.col("block"), *[F.col(c).alias(f"b_{c}") for c in ("ids", "labels", "matrix")]).repartition(max(n, 1), "block")
    every = chunks.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(n)))) if n else chunks.withColumn("block", F.lit(0))
    met = places.join(every.repartition(max(n, 1), "block"), "block")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = lambda x: np.frombuffer(x.as_buffer(), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                b_ids, b_labels, ids, labels = (numbers(row[c]) for c in ("b_ids", "b_labels", "ids", "labels"))
                scan = Scan(numbers(row["b_matrix"]).reshape(-1, len(b_ids)))
                anchors = numbers(row["matrix"]).reshape(-1, len(ids)).T
                more = list(zip(*[row[c].as_py() for c in extra])) or [()] * len(ids)
                found = [np.asarray(part, np.int64).reshape(-1, len(columns)) for k in range(len(ids))
                         for part in find(ids[k], labels[k], anchors[k], *more[k], b_ids, b_labels, scan)]
                if found:
                    table = np.concatenate(found)
                    yield pa.RecordBatch.from_arrays([pa.array(table[:, c].copy()) for c in range(len(columns))], list(columns))

    return met.drop("block").mapInArrow(scanned, ", ".join(f"{c} {t}" for c, t in columns.items()))


def _ranked(rows: DataFrame, keys: list[str], score: str, id: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine(spark: SparkSession, vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
         least: int = 30, most: int = 90) -> DataFrame:
    """For every anchor and each of its positives, the hardest negatives that are not too close.

    ``vectors`` is as ``whole_vectors`` gives it and ``anchors`` a condition on its ``id``.
    A score is the inner product of two vectors, as a 64-bit number.  An anchor's positives are its best ``positives``
    other rows of the same label; a positive's negatives are the best ``negatives`` rows of
    other labels whose score is at least ``least`` and at most ``most`` percent of the
    positive's.  Equal scores go by the smaller id.  Anchors without positives, and
    positives without negatives, have no rows.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        folder = work_folder(spark, f"negatives-{name}")
        df.write.parquet(folder)
        return spark.read.schema(df.schema).parquet(folder)

    vectors = stored(vectors, "vectors")
    blocks = stored(_packed(vectors, BLOCK).withColumn("part", F.monotonically_increasing_id()), "blocks")
    numbers = blocks.select("part").withColumn("block", F.row_number().over(Window.orderBy("part")))
    blocks = blocks.join(numbers, "part")
    chosen = vectors.where(anchors)

    def same_label(id, label, anchor, ids, labels, scan):
        rows, scores = scan.survivors(anchor, np.flatnonzero((labels == label) & (ids != id)), _top(positives))
        best = _best(ids[rows], scores, positives)
        yield np.stack([np.full(len(best), id), ids[rows][best], scores[best]], 1)

    found = _scanned(spark, blocks, _packed(chosen, CHUNK), same_label, {"anchor_id": "long", "positive_id": "long", "positive_score": "long"})
    pairs = stored(_ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    with_positives = chosen.join(pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "id")

    def other_labels(id, label, anchor, its_positives, ids, labels, scan):
        windows = [(p["positive_id"], p["positive_score"], -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100)
                   for p in its_positives]

        def keep(low, high):
            alive = np.zeros(len(low), bool)
            for *_, a, b in windows:
                alive |= (high >= a) & (low <= b)
            return alive

        rows, scores = scan.survivors(anchor, np.flatnonzero(labels != label), keep)
        for positive, score, a, b in windows:
            inside = np.flatnonzero((scores >= a) & (scores <= b))
            best = inside[_best(ids[rows[inside]], scores[inside], negatives)]
            one = np.ones(len(best), np.int64)
            yield np.stack([one * id, one * positive, one * score, ids[rows[best]], scores[best]], 1)

    found = _scanned(spark, blocks, _packed(with_positives, CHUNK, ("positives",)), other_labels,
                     {c: "long" for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")})
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
