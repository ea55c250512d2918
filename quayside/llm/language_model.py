"""Log-probability of texts by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts with counts of the byte that followed, taken
from all training texts.  A byte is predicted from the longest context that has
been seen; one that never followed it escapes to the next shorter context (method
C: the escape counts as often as there are distinct followers).  There, bytes
that the longer context would have predicted are excluded, so all probabilities
of a position add up to one.

A context with its follower packs into one 64-bit number, the follower last, so
the trie is a few sorted arrays and a shorter context is a mask.  The trie grows with
the corpus and is never in one place: contexts that end in the same three bytes form
a branch, and each distinct gram of the corpus is scored once, in its branch.  Texts
then add up the scores of their grams; the most frequent ones are sent to the
executors, the others meet their scores in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import text as T
from quayside.llm.rare_keys import add_rare
from quayside.session import work_folder

#: Longest context in bytes.
ORDER = 6
#: Longest context that all branches of the trie share; there are at most 256**3 grams of this order.
SHARED = 2
#: Bytes that UTF-8 never has mark the space before a text and its end.
BEFORE, END = 0xFF, 0xFE
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, with the ``ORDER`` bytes before it; offsets of each text."""
    data, offsets = T.utf8(texts)
    n, pad = len(offsets) - 1, ORDER + 1
    begins = offsets[:-1] + np.arange(n) * pad + ORDER
    ends = begins + np.diff(offsets)
    real = np.ones(len(data) + n * pad, bool)
    real[(begins[:, None] - np.arange(1, ORDER + 1)).ravel()] = False
    inner = real.copy()
    inner[ends] = False
    padded = np.full(len(real) + 7, BEFORE, np.uint8)
    flat = padded[7:]
    flat[inner] = _FOLD[data]
    flat[ends] = END
    # The eight bytes up to each position as one number, of which a gram is the last seven.
    wide = np.ndarray(len(real), ">u8", padded, strides=(1,))
    return wide[real].astype(np.uint64) & np.uint64((1 << 8 * (ORDER + 1)) - 1), offsets + np.arange(n + 1)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count_grams(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """Every ``gram`` of a table, how often texts use it (``uses``) and how often those of the training rows do (``count``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
        for batch in T.slices(batches, "_text"):
            found, at = grams(batch.column("_text"))
            learnt = np.repeat(batch.column("_training").to_numpy(zero_copy_only=False), np.diff(at))
            for part, weight in ((found[learnt], (1, 1)), (found[~learnt], (1, 0))):
                new, n = np.unique(part, return_counts=True)
                keys, counts = np.concatenate([keys, new]), np.concatenate([counts, n[:, None] * np.array(weight)])
            keys, counts = _merged(keys, counts)
            if len(keys) > 4_000_000:
                yield _gram_rows(keys, counts)
                keys, counts = keys[:0], counts[:0]
        yield _gram_rows(keys, counts)

    rows = docs.select(F.col(text).alias("_text"), F.coalesce(training, F.lit(False)).alias("_training"))
    return rows.mapInArrow(counted, "gram long, uses long, count long").groupBy("gram").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count"))


def _gram_rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    uses, count = np.ascontiguousarray(counts.T)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(uses), pa.array(count)], ["gram", "uses", "count"])


class Trie:
    """Contexts of every order with what scoring needs to know about each.

    ``grams[k]`` and ``counts[k]`` list context and follower of order ``k``;
    ``contexts[k]`` its contexts with ``total`` and ``distinct`` followers, and
    ``rest``: the same for the next shorter context once these followers are excluded.
    A ``trunk`` holds the orders up to ``SHARED``; a branch on it needs only its own grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, trunk: Trie | None = None, longest: int = ORDER):
        names = ("grams", "counts", "contexts", "total", "distinct", "rest")
        for name in names:
            setattr(self, name, list(getattr(trunk, name)) if trunk else [])
        for k in range(len(self.grams), longest + 1):
            g, n = _merged(keys & np.uint64((1 << 8 * (k + 1)) - 1), counts)
            context = g >> np.uint64(8)
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[: len(g)])
            total = np.add.reduceat(n, first) if len(g) else n
            distinct = np.diff(np.append(first, len(g)))
            rest = np.zeros((2, len(first)), np.int64)
            if k and len(g):
                shorter = g & np.uint64((1 << 8 * k) - 1)
                above = np.searchsorted(self.contexts[k - 1], shorter[first] >> np.uint64(8))
                taken = np.add.reduceat(self.counts[k - 1][np.searchsorted(self.grams[k - 1], shorter)], first)
                rest = np.stack([self.total[k - 1][above] - taken, self.distinct[k - 1][above] - distinct])
            for name, value in zip(names, (g, n, context[first], total, distinct, rest)):
                getattr(self, name).append(value)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability of each follower in its context."""
        out = np.zeros(len(keys))
        left = np.arange(len(keys))
        rest = np.full((2, len(keys)), -1, np.int64)  # followers not excluded, where a longer context was seen
        for k in range(ORDER, -1, -1):
            if not len(left) or not len(self.grams[k]):
                continue
            key = keys[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(self.contexts[k], key >> np.uint64(8)), len(self.contexts[k]) - 1)
            seen = self.contexts[k][at] == key >> np.uint64(8)
            total = np.where(rest[0] >= 0, rest[0], self.total[k][at])
            distinct = np.where(rest[0] >= 0, rest[1], self.distinct[k][at])
            place = np.minimum(np.searchsorted(self.grams[k], key), len(self.grams[k]) - 1)
            hit = seen & (self.grams[k][place] == key)
            amount = np.where(hit, self.counts[k][place], distinct)
            open_ = seen & (distinct > 0)  # nothing left to predict: escape for certain
            out[left[open_]] += np.log10(amount[open_] / (total + distinct)[open_])
            rest = np.where(seen, self.rest[k][:, at], rest)[:, ~hit]
            left = left[~hit]
        out[left] -= np.log10(256 - (self.distinct[0][0] if len(self.distinct[0]) else 0))
        return out


def score_grams(counts: DataFrame, branch_size: int = 50_000) -> DataFrame:
    """``gram``, ``uses`` and ``log10``, the log-probability of the gram's last byte behind the others.

    A branch holds about ``branch_size`` grams, so their number grows with the table."""
    learnt = counts.where("count > 0")
    short = learnt.groupBy(F.col("gram").bitwiseAND((1 << 8 * (SHARED + 1)) - 1).alias("gram")).agg(F.sum("count").alias("count")).toArrow()
    trunk = counts.sparkSession.sparkContext.broadcast(
        Trie(short["gram"].to_numpy().view(np.uint64), short["count"].to_numpy(), longest=SHARED))

    def scored(branch: pa.Table) -> pa.Table:
        keys, n = branch["gram"].to_numpy().view(np.uint64), branch["count"].to_numpy()
        trie = Trie(keys[n > 0], n[n > 0], trunk.value)
        return pa.table({"gram": branch["gram"], "uses": branch["uses"], "log10": trie.log10(keys)})

    ending = F.shiftright("gram", 8).bitwiseAND((1 << 8 * (SHARED + 1)) - 1)
    branches = counts.count() // branch_size + 1
    return counts.groupBy(F.pmod(F.xxhash64(ending), F.lit(branches)).alias("branch")).applyInArrow(
        scored, "gram long, uses long, log10 double")


def score(spark: SparkSession, docs: DataFrame, training: Column, text: str = "text",
          keep: tuple[str, ...] = ("doc_id",), most: int = 2_000_000) -> DataFrame:
    """Each document's ``keep`` columns with ``score``, the log10 probability of its text and its end.

    The model learns from all rows where ``training`` is true.  An empty or NULL text has
    the probability of ending at once; repeated rows are learnt from and scored one by
    one.  ``most`` grams are sent to the executors; it changes no result."""
    counted, valued = work_folder(spark, "gram-counts"), work_folder(spark, "gram-scores")
    count_grams(docs, text, training).write.parquet(counted)
    score_grams(spark.read.schema("gram long, uses long, count long").parquet(counted)).write.parquet(valued)
    values = spark.read.schema("gram long, uses long, log10 double").parquet(valued)
    head = values.orderBy(F.desc("uses"), "gram").limit(most).select("gram", "log10").toArrow()
    order = np.argsort(head["gram"].to_numpy())
    shared = spark.sparkContext.broadcast(
        (np.append(head["gram"].to_numpy()[order].view(np.uint64), np.uint64(2**64 - 1)), np.append(head["log10"].to_numpy()[order], 0)))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for batch in T.slices(batches, "_text"):
            keys, at = grams(batch.column("_text"))
            distinct, which = np.unique(keys, return_inverse=True)
            place = np.searchsorted(known, distinct)
            found = known[place] == distinct
            sums = np.add.reduceat(np.where(found, logs[place], 0)[which], at[:-1])
            rare = np.flatnonzero(~found[which])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, at).astype(np.int32)), pa.array(keys[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(sums), lists], ["_row", "_logs", "_rare"])

    rows = docs.select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    partial = rows.mapInArrow(looked_up, f"_row {kind}, _logs double, _rare array<long>")
    return add_rare(spark, partial, values.select(F.col("gram").alias("key"), F.col("log10").alias("value"))).select(
        "_row.*", (F.col("_logs") + F.col("_sum")).alias("score"))
