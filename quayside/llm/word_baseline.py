"""Add-one word frequencies as a baseline for language models.

Words are counted over all training texts.  Executors get the most frequent words;
the rest, however many there are, meet their counts in a join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import text as T
from quayside.llm.rare_keys import add_rare
from quayside.session import work_folder


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its fingerprint) and ``count`` over all rows of a table with the column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "text", 16 << 20):
            words, n = np.unique(T.words_of(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "count"])

    return texts.select("text").mapInArrow(counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score(spark: SparkSession, docs: DataFrame, training: DataFrame, text: str = "text",
          keep: tuple[str, ...] = ("doc_id",), most: int = 1_000_000) -> DataFrame:
    """Each document's ``keep`` columns with its tokens scored by their frequency in ``training``.

    Tokens are the words and one end per text.  Added columns: ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score``, the sum
    of ``log10((c + 1) / (N + V + 1))`` for counts ``c``, ``N`` tokens and ``V`` distinct
    ones.  ``most`` words are sent to the executors; it changes no result."""
    folder = work_folder(spark, "word-counts")
    texts = training.select(F.col(text).alias("text"))
    count_words(texts).write.parquet(folder)
    counts = spark.read.schema("word long, count long").parquet(folder)
    ends = texts.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, spread = n_words + ends, distinct + (ends > 0)
    frequent = counts.orderBy(F.desc("count"), "word").limit(most)
    head = frequent.toArrow()
    words, n = head["word"].to_numpy().view(np.uint64), head["count"].to_numpy()
    order = np.argsort(words)
    shared = spark.sparkContext.broadcast((np.append(words[order], np.uint64(2**64 - 1)), np.append(n[order], 0)))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = shared.value
        for batch in T.slices(batches, "_text"):
            words, at = T.words_of(batch.column("_text"))
            place = np.searchsorted(known, words)
            count = np.where(known[place] == words, n[place], 0)
            found = count > 0
            logs = np.concatenate([[0.0], np.cumsum(np.log10(count + 1))])
            hits = np.concatenate([[0], np.cumsum(found)])
            rare = pa.ListArray.from_arrays(pa.array((at - hits[at]).astype(np.int32)), pa.array(words[~found].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(np.diff(at)), pa.array(np.diff(hits[at])), pa.array(np.diff(logs[at])), rare],
                ["_row", "_words", "_known", "_logs", "_rare"])

    rows = docs.select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    partial = rows.mapInArrow(looked_up, f"_row {kind}, _words long, _known long, _logs double, _rare array<long>")
    values = counts.select(F.col("word").alias("key"), F.log10(F.col("count") + 1).alias("value"))
    n_tokens = F.col("_words") + 1
    return add_rare(spark, partial, values).select(
        "_row.*", n_tokens.alias("n_tokens"),
        (F.col("_known") + F.col("_more") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_logs") + F.col("_sum") + float(np.log10(ends + 1))
         - n_tokens * float(np.log10(total + spread + 1))).alias("base_score"))
