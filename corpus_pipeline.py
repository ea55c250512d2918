"""Prepare a raw text corpus for training: filter, deduplicate, decontaminate and tokenize.

``STAGES`` names the steps in order.  Each takes (spark, docs, folder), where
``folder`` also holds the labels and benchmark items, and works on what the step
before it kept; all but the last return the columns of ``docs``.  ``run`` writes
each step's result as Parquet, so that a lost executor costs one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import bpe, decontamination, near_copies, repeated_lines, toxicity
from quayside.session import work_folder


def _tagged(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``text`` and ``tag``, which names a row by id and text, so NULL and repeated ids do no harm."""
    return docs.select(F.struct("*").alias("row"), "text", "doc_id", F.xxhash64("doc_id", "text").alias("tag"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    weights = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score(_tagged(docs), weights, keep=("row",)).where("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines copied from earlier documents; a document of nothing else goes."""
    freed = repeated_lines.delete_copies(spark, _tagged(docs).drop("tag"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("deleted") > 0, F.length("text")).otherwise(F.col("row.n_chars"))}
    return freed.where("lines = 0 OR deleted < lines").select(
        *(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    rows = _tagged(docs)
    groups = near_copies.near_copy_groups(spark, rows.select(F.struct("doc_id", "tag").alias("name"), "text"), key="name")
    other = groups.where("component_id.tag <> name.tag").select("name.tag").distinct()
    kept = rows.join(other, "tag", "left_anti")
    repeated = groups.groupBy("name.tag").count().where("count > 1").select("tag")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "tag", "left_anti").unionByName(kept.join(repeated, "tag", "left_semi").dropDuplicates(["tag"]))
    return kept.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = _tagged(docs)
    found = decontamination.contained_items(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), doc_key="tag")
    return rows.join(found.select("tag").distinct(), "tag", "left_anti").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, by the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode(docs, vocabulary, keep=("doc_id", "lang", "source")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = work_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
