"""Toxic sentences, learnt from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences, and it is toxic if
at least one of them is.  Each sentence gets a probability from a logistic model
over its words and their beginnings; noisy-or combines them into the document's,
``1 - (1 - p1)(1 - p2)...``.  Only documents carry labels, yet the fitted
sentence probabilities tell where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import text as T

#: log2 of the number of weights.
BITS = 20
#: Beginnings of words, in bytes, that are features beside the whole word.
HEADS = (4, 5, 6, 7)
#: Bytes of text whose sentences are weighed at once; their features take about thirty times as much memory.
SCORED = 1 << 20
_END = np.zeros(256, bool)
_END[list(b".!?")] = True


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words (a row each), first word of each sentence, sentence offsets of each text, first bytes.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, at a line
    feed and with the text."""
    data, offsets = T.utf8(texts)
    starts, ends = T.word_spans(data, offsets)
    if not len(starts):
        return np.zeros((0, len(HEADS) + 1), np.int32), starts, np.zeros(len(texts) + 1, np.int64), starts
    shift = np.uint64(64 - BITS)
    bare = np.where(np.isin(data[ends - 1], list(b".,;:!?")) & (ends - starts > 1), ends - 1, ends)
    features = np.empty((len(starts), len(HEADS) + 1), np.int32)
    features[:, 0] = T.span_hashes(data, starts, bare) >> shift
    for i, n in enumerate(HEADS, 1):
        features[:, i] = T.mix(T.span_hashes(data, starts, np.minimum(starts + n, bare)) + np.uint64(n)) >> shift
    lines = np.concatenate([[0], np.cumsum(data == 10)])[starts]
    at = np.searchsorted(starts, offsets)
    first = np.concatenate([[True], _END[data[ends[:-1] - 1]] | (np.diff(lines) > 0)])
    first[at[:-1][at[:-1] < len(starts)]] = True
    first = np.flatnonzero(first)
    return features, first, np.searchsorted(first, at), starts[first]


def sentence_log_odds(features: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log-odds of each sentence; the last weight is the bias."""
    if not len(first):
        return np.zeros(0)
    return np.add.reduceat(weights[features].sum(1, dtype=np.float64), first) + float(weights[-1])


def noisy_or(log_odds: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probability of each text that at least one of its sentences is toxic; 0 without sentences."""
    clean = np.concatenate([[0.0], np.cumsum(-np.logaddexp(0, log_odds))])
    return -np.expm1(clean[at[1:]] - clean[at[:-1]])


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 12, rate: float = 0.3, group: int = 256, seed: int = 5) -> np.ndarray:
    """Weights that make the noisy-or of the sentences likely to give the labels (AdaGrad).

    Features seen less than once in 300 texts keep weight 0: they would only be learnt by heart."""
    weights = np.zeros((1 << BITS) + 1, np.float32)
    weights[-1] = -5
    grown = np.full(len(weights), 1e-3, np.float32)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    bags = [(sentences(texts.take(pa.array(order[i: i + group]))), labels[order[i: i + group]])
            for i in range(0, len(order), group)]
    seen = sum((np.bincount(bag[0].ravel(), minlength=1 << BITS) for bag, _ in bags), np.zeros(1 << BITS, np.int64))
    common = np.append(seen >= max(2, len(texts) // 300), True)
    for _ in range(epochs):
        for k in rng.permutation(len(bags)).tolist():
            (features, first, at, _), y = bags[k]
            if not len(first):
                continue
            z = sentence_log_odds(features, first, weights)
            p = np.repeat(np.clip(noisy_or(z, at), 1e-9, 1), np.diff(at))
            truth = np.repeat(y, np.diff(at))
            slope = np.where(truth > 0, (p - 1) / p, 1.0) * np.exp(-np.logaddexp(0, -z))
            each = np.repeat(slope, np.diff(np.append(first, len(features))))
            step = np.bincount(features.ravel(), np.repeat(each, features.shape[1]), 1 << BITS) / len(y)
            step = np.append(step, slope.sum() / len(y)).astype(np.float32) * common
            grown += step * step
            weights -= rate * step / np.sqrt(grown)
    return weights


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most: int = 20_000) -> np.ndarray:
    """Fit on at most ``most`` labelled documents, in one task.

    The bound keeps the fit the same size for any corpus; a hash of the key
    chooses the documents.  Rows with a NULL key or label are left out."""
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("key"), "label").limit(most)
    )
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "key").select("text", "label")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if sum(map(len, found)):
            table = pa.Table.from_batches(found)
            weights = fit(table["text"].cast(pa.large_string()).combine_chunks(), table["label"].to_numpy())
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    taken = rows.orderBy(F.xxhash64("text"), "label").limit(most).repartition(1)
    found = taken.mapInArrow(fitted, "weights binary").collect()
    if not found:
        return np.append(np.zeros(1 << BITS, np.float32), np.float32(-5))
    return np.frombuffer(found[0]["weights"], np.float32)


def score(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's ``keep`` columns with its toxic ``score`` (0 to 1).

    Empty and NULL texts score 0; repeated rows are scored one by one."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "_text"):
            odds, counts = [], []
            for part in T.slices([batch], "_text", SCORED):
                features, first, at, _ = sentences(part.column("_text"))
                odds.append(sentence_log_odds(features, first, shared.value))
                counts.append(np.diff(at))
            p = noisy_or(np.concatenate(odds), np.cumsum(np.concatenate([[0], *counts])))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(p)], ["_row", "_score"])

    rows = docs.select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(scored, f"_row {kind}, _score double").select("_row.*", F.col("_score").alias("score"))


def offending_sentences(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text",
                        threshold: float = 0.5) -> DataFrame:
    """The sentences whose own probability reaches ``threshold``: ``key``, ``sentence`` and ``probability``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "_text", SCORED):
            texts = batch.column("_text")
            data, offsets = T.utf8(texts)
            features, first, at, begins = sentences(texts)
            p = np.exp(-np.logaddexp(0, -sentence_log_odds(features, first, shared.value)))
            hits = np.flatnonzero(p >= threshold)
            text_of = np.searchsorted(at, hits, "right") - 1
            stops = np.minimum(np.append(begins, len(data))[hits + 1], offsets[text_of + 1])
            found = [data[a:b].tobytes().decode().strip() for a, b in zip(begins[hits].tolist(), stops.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").take(pa.array(text_of)), pa.array(found, pa.string()), pa.array(p[hits])],
                ["_key", "sentence", "probability"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    found = rows.mapInArrow(located, f"_key {kind}, sentence string, probability double")
    return found.withColumnRenamed("_key", key)
