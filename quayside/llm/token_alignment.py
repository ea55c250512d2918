"""How the tokens of two tokenizers lie over the same text.

Every document is read as a space and its text.  Side A is a byte-level BPE file of the
``tokenizers`` library, side B a ``sentencepiece`` model, which adds the space itself.
Tokens are placed by the bytes they stand for.  Within a batch, an as-of join keyed by
document finds the token of the other side that covers each token's start; both
directions together give all overlaps.  Overlapping tokens with equal ends close a
group: the shortest stretch of text that both sides cut off whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm import text as T
from quayside.llm.bpe import byte_letters
from quayside.llm.byte_tokens import CUT, Words, join_tokens, library_encoder, load, sums
from quayside.session import work_folder


class Sides:
    """Both tokenizers of one Python worker, with the bytes of their tokens by id."""

    def __init__(self, a_content: str, b_content: bytes):
        import sentencepiece

        byte = byte_letters()
        vocabulary = {i: t for t, i in json.loads(a_content)["model"]["vocab"].items()}
        self.a_bytes = _table({i: bytes(byte[c] for c in t) for i, t in vocabulary.items()})
        model = sentencepiece.SentencePieceProcessor(model_proto=b_content)
        self.b_bytes = _table({
            i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else b"" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())})

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = model.encode(words, num_threads=1)
            return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64, len(ids))

        self.words = Words(library_encoder(load(a_content), self.a_bytes, " "), encode)

    def tokens(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for all texts in a row, and where each text's begin (and the last ends).

        Neither side has a token across a single space between other characters, so words
        are encoded by themselves; both sides put the space before each word."""
        parts = [CUT.split(t) if t else [] for t in texts]
        at, words = np.cumsum([0, *map(len, parts)]), list(chain.from_iterable(parts))
        (a, a_sizes), (b, b_sizes) = self.words.tokens(words)
        return (a, sums(a_sizes, at)), (b, sums(b_sizes, at))


def _table(spelled: dict[int, bytes]) -> pa.LargeBinaryArray:
    return pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())


def _only(ids: np.ndarray, at: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of the good texts alone; the others keep an empty run."""
    sizes = np.diff(at)
    return ids[np.repeat(good, sizes)], np.concatenate([[0], np.cumsum(sizes * good)])


def overlaps(a_start: np.ndarray, a_doc: np.ndarray, b_start: np.ndarray, b_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of an A and a B token that share a byte, by their starts; each pair may come twice."""
    a = pd.DataFrame({"start": a_start, "doc": a_doc, "a": np.arange(len(a_start))})
    b = pd.DataFrame({"start": b_start, "doc": b_doc, "b": np.arange(len(b_start))})
    both = [pd.merge_asof(x, y, on="start", by="doc") for x, y in ((a, b), (b, a))]
    return tuple(np.concatenate([x[side].to_numpy(np.int64) for x in both]) for side in ("a", "b"))


def _pairs(doc: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n_groups: int,
           width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked ids of each document as (document, ``a * width + b``, links).

    ``a`` and ``b`` are ids with their groups, ``doc`` the document of each group.  Ids
    are counted within a group before they are paired, so a long group stays small."""
    def counted(ids, group, width):
        keys, n = np.unique(group * width + ids, return_counts=True)
        return keys // width, keys % width, n, np.searchsorted(keys // width, np.arange(n_groups + 1))

    ga, ids_a, na, at_a = counted(a[0].astype(np.int64), a[1], 1 << 31)
    _, ids_b, nb, at_b = counted(b[0].astype(np.int64), b[1], 1 << 31)
    partners = np.diff(at_b)[ga]
    left = np.repeat(np.arange(len(ga)), partners)
    right = at_b[ga[left]] + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    keys, links, d = ids_a[left] * width + ids_b[right], na[left] * nb[right], doc[ga[left]]
    order = np.lexsort((keys, d))
    keys, links, d = keys[order], links[order], d[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (d[1:] != d[:-1])])[: len(keys)])
    return d[first], keys[first], np.add.reduceat(links, first) if len(first) else links


_sides: dict[tuple[str, str], Sides] = {}


def align(docs: DataFrame, a_file: str, b_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's ``keep`` columns with the alignment of its tokens.

    Added columns: ``n_a``, ``n_b`` and ``n_groups``; ``groups``, the ids of every group as
    ``a1,a2|b1;a3|b2,b3``; ``n_links``, the pairs of an A and a B token in one group;
    and ``pairs`` and ``links``, the distinct linked ids of the document as ``a * 2^31 + b``
    with how often each is linked.  NULL and empty texts, and those that a side changes
    before it cuts them, have no tokens.  Repeated rows are aligned one by one; a kept
    column with the name of an added one gives way to it."""
    with open(a_file, encoding="utf-8") as f, open(b_file, "rb") as g:
        shared = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    kinds = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "pairs": "array<long>", "links": "array<long>"}

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (a_file, b_file) not in _sides:
            _sides.clear()
            _sides[a_file, b_file] = Sides(*shared.value)
        sides = _sides[a_file, b_file]
        # What stands before and after an id in ``groups``: ids of A, then of B, each once followed by "," and once by its end.
        marks = pa.array([f"{i}{end}" for table, ends in ((sides.a_bytes, ",|"), (sides.b_bytes, ",;")) for end in ends for i in range(len(table))], pa.large_binary())
        for batch in T.slices(batches, "_text", 1 << 20):
            yield _aligned(sides, marks, batch, list(kinds))

    rows = docs.select(F.struct(F.lit(0).alias("_"), *[c for c in keep if c not in kinds]).alias("_row"), F.col(text).alias("_text"))
    schema = ", ".join([f"_row {rows.schema['_row'].dataType.simpleString()}", *[f"{c} {t}" for c, t in kinds.items()]])
    return rows.mapInArrow(aligned, schema).select("_row.*", *kinds).drop("_")


def _aligned(sides: Sides, marks: pa.LargeBinaryArray, batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    texts = [t or "" for t in batch.column("_text").to_pylist()]
    a, b = sides.tokens(texts)
    spelled = zip(texts, join_tokens(sides.a_bytes, *a).to_pylist(), join_tokens(sides.b_bytes, *b).to_pylist())
    good = np.fromiter((bool(t) and x == y == b" " + t.encode() for t, x, y in spelled), bool, len(texts))
    (a, a_at), (b, b_at) = _only(*a, good), _only(*b, good)
    docs = np.arange(len(texts))
    a_doc, b_doc = np.repeat(docs, np.diff(a_at)), np.repeat(docs, np.diff(b_at))
    sizes = [np.diff(join_offsets(table, ids)) for table, ids in ((sides.a_bytes, a), (sides.b_bytes, b))]
    a_end, b_end = map(np.cumsum, sizes)
    over_a, over_b = overlaps(a_end - sizes[0], a_doc, b_end - sizes[1], b_doc)
    closing = a_end[over_a] == b_end[over_b]
    a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
    a_last[over_a[closing]] = b_last[over_b[closing]] = True
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    n_groups, group_doc = int(a_last.sum()), a_doc[a_last]
    a_in, b_in = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    # In ``groups``, an A token comes behind the B tokens of earlier groups and a B token behind its group's A tokens.
    b_before, a_until = np.cumsum(b_in) - b_in, np.cumsum(a_in)
    marked = np.empty(len(a) + len(b), np.int64)
    marked[np.arange(len(a)) + b_before[a_group]] = a + len(sides.a_bytes) * a_last
    marked[np.arange(len(b)) + a_until[b_group]] = b + 2 * len(sides.a_bytes) + len(sides.b_bytes) * b_last
    written = join_tokens(marks, marked, a_at + b_at).cast(pa.large_string())
    d, keys, links = _pairs(group_doc, (a, a_group), (b, b_group), n_groups, 1 << 31)
    at = pa.array(np.searchsorted(d, np.arange(len(texts) + 1)).astype(np.int32))
    per_doc = lambda weights=None: pa.array(np.bincount(group_doc, weights, len(texts)).astype(np.int64))
    columns = [pa.array(np.diff(a_at)), pa.array(np.diff(b_at)), per_doc(), per_doc(a_in * b_in),
               pa.array([w[:-1] for w in written.to_pylist()], pa.string()),
               pa.ListArray.from_arrays(at, pa.array(keys)), pa.ListArray.from_arrays(at, pa.array(links))]
    return pa.RecordBatch.from_arrays([batch.column("_row"), *columns], ["_row", *names])


def join_offsets(table: pa.LargeBinaryArray, ids: np.ndarray) -> np.ndarray:
    """Where each token's bytes begin, and the last ends, when all are joined."""
    sizes = np.diff(np.frombuffer(table.buffers()[1], np.int64)[: len(table) + 1])
    return np.concatenate([[0], np.cumsum(sizes[ids])])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, in how many documents its ids are linked, and whether that is the most for its A id (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 31)))
    return counts.withColumn("best", F.col("documents") == most)


def rate_links(spark: SparkSession, aligned: DataFrame, shared: int = 1_000_000) -> DataFrame:
    """``aligned``, without ``pairs`` and ``links``, with ``n_best`` and ``count_sum``.

    A link's count is the number of documents, in all of ``aligned``, in which its ids are
    linked.  ``count_sum`` adds up the counts of a document's links; ``n_best`` are those
    whose count is the highest of their A id.  The ``shared`` most frequent pairs are sent
    to the executors, which takes the common ones out of the shuffle; the rest, if there
    are more, are joined.  The number changes no result."""
    aligned_at, counts_at = work_folder(spark, "alignments"), work_folder(spark, "pair-counts")
    aligned.withColumn("_id", F.monotonically_increasing_id()).write.parquet(aligned_at)
    stored = spark.read.parquet(aligned_at)
    pair_counts(stored).write.parquet(counts_at)
    counts = spark.read.parquet(counts_at)
    n = counts.count()
    frequent = counts if n <= shared else counts.orderBy(F.desc("documents"), "pair").limit(shared)
    links = stored.select("_id", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")
    met = links.join(F.broadcast(frequent), "pair")
    if n > shared:
        rest = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti")
        met = met.unionByName(rest.join(counts.hint("shuffle_merge"), "pair"))
    sums = met.groupBy("_id").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                  F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    out = stored.drop("pairs", "links", "n_best", "count_sum").join(sums, "_id", "left").drop("_id")
    return out.fillna(0, ["n_best", "count_sum"])
