"""Benchmark items inside longer documents.

An item is contained in a document that holds at least a share ``t`` of its word
shingles.  Similarity of whole texts cannot find a short item in a long document,
so the search is by containment: items are partitioned by size, and each
partition's size bound gives the number of smallest hashes (a MinHash signature)
of which a containing document must hold one.  An item of up to ``u`` shingles
may miss ``(1 - t) * u`` of them, so one hash more than that cannot all be
missing: no contained item is lost.  Documents that hold a signature hash are
then checked shingle by shingle, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm import text as T
from quayside.llm.membership import bit_map, may_hold


def _shingle_rows(words: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and fingerprint of every ``k``-word window."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    whole = np.flatnonzero(text[: max(0, len(words) - k + 1)] == text[k - 1:])
    return text[whole], whole, T.mix(T.windows(words, k)[whole] + np.uint64(k))


def _spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, k: int) -> pa.Array:
    """The words of each window, lower-cased and joined by single spaces."""
    return pa.array([b" ".join(data[a:b].tobytes().lower().split()).decode()
                     for a, b in zip(starts[first].tolist(), ends[first + k - 1].tolist())], pa.string())


def item_shingles(items: DataFrame, key: str, text: str, k: int, t: float) -> DataFrame:
    """Distinct shingles of each item: ``item``, ``width``, ``hash``, ``shingle``, ``size``, ``signature``.

    An item of fewer than ``k`` words has its whole word sequence as its shingle."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "text"):
            data, offsets = T.utf8(batch.column("text"))
            starts, ends = T.word_spans(data, offsets)
            words, at = T.span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
            for width in range(1, k + 1):
                of, first, hashes = _shingle_rows(words, at, width)
                fits = (width == k) | (np.diff(at)[of] == width)
                of, first, hashes = of[fits], first[fits], hashes[fits]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item").take(pa.array(of)), pa.array(np.full(len(of), width, np.int32)),
                     pa.array(hashes.view(np.int64)), _spell(data, starts, ends, first, width)],
                    ["item", "width", "hash", "shingle"])

    rows = items.select(F.col(key).alias("item"), F.col(text).alias("text"))
    kind = rows.schema["item"].dataType.simpleString()
    found = rows.mapInArrow(listed, f"item {kind}, width int, hash long, shingle string").distinct()
    by_item = Window.partitionBy("item")
    upper = F.pow(F.lit(2), F.floor(F.log2("size")) + 1) - 1
    return (
        found.withColumn("size", F.count("*").over(by_item))
        .withColumn("signature", F.row_number().over(by_item.orderBy("hash", "shingle"))
                    <= F.floor(upper * (1 - t) + 1e-9) + 1)
    )


def contained_items(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id",
                    text: str = "text", k: int = 5, t: float = 0.75) -> DataFrame:
    """Pairs of document and item where the document holds at least ``t`` of the item's shingles.

    Columns: ``doc_key``, ``item_key``, ``shared`` and ``size`` (shingles) and
    ``containment``.  Rows with the same key, NULL included, are one document or
    item; NULL and empty texts hold nothing and are held by nothing."""
    shingles = item_shingles(items, item_key, text, k, t).persist()
    every, signatures = bit_map(shingles, "hash"), bit_map(shingles.where("signature"), "hash")
    widths = sorted(r["width"] for r in shingles.select("width").distinct().collect())
    session = docs.sparkSession.sparkContext
    maps = session.broadcast((every, signatures))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, signatures = maps.value
        for batch in T.slices(batches, "text"):
            data, offsets = T.utf8(batch.column("text"))
            starts, ends = T.word_spans(data, offsets)
            words, at = T.span_hashes(data, starts, ends), np.searchsorted(starts, offsets)
            for width in widths:
                of, first, hashes = _shingle_rows(words, at, width)
                candidate = np.zeros(batch.num_rows, bool)
                candidate[of[may_hold(signatures, hashes)]] = True
                hits = np.flatnonzero(candidate[of])
                hits = hits[may_hold(every, hashes[hits])]
                of, first, hashes = of[hits], first[hits], hashes[hits]
                once = np.unique(hashes + T.mix(of.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
                of, first, hashes = of[once], first[once], hashes[once]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(of)), pa.array(hashes.view(np.int64)),
                     _spell(data, starts, ends, first, width)], ["doc", "hash", "shingle"])

    rows = docs.select(F.col(doc_key).alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    hits = rows.mapInArrow(searched, f"doc {kind}, hash long, shingle string").distinct()
    return (
        hits.join(shingles.select("item", "hash", "shingle", "size", "signature"), ["hash", "shingle"])
        .groupBy("doc", "item")
        .agg(F.count("*").alias("shared"), F.max("size").alias("size"), F.max("signature").alias("candidate"))
        .where(F.col("candidate") & (F.col("shared") >= t * F.col("size")))
        .select(F.col("doc").alias(doc_key), F.col("item").alias(item_key), "shared", "size",
                (F.col("shared") / F.col("size")).alias("containment"))
    )
