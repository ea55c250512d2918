"""Jobs that prepare a text corpus: each takes (spark, folder) and returns a DataFrame.

``folder`` holds ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``),
``benchmark.parquet`` (``item_id``, ``text``) and ``pages.parquet`` (``page_id``,
``url``, ``html``) and ``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``).  Every job works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    bpe, byte_tokens, decontamination, hard_negatives, language_model, near_copies, passages, quality, repeated_lines, sharding,
    token_alignment, toxicity, urls, word_baseline,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key as text; a NULL key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; documents of fold 0 of 5 are held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    weights = toxicity.train(docs, labels.where(fold("doc_id", 5) != 0))
    return toxicity.score(docs, weights).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with benchmark items they contain, by at least three quarters of the item's word shingles."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, and that of its words by frequency alone; fold 2 of 7 is held out from training."""
    # Rows of equal tag have equal texts and so equal scores.
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("tag"))
    held_out = fold("doc_id", 7) == 2
    scores = language_model.score(spark, docs, ~held_out, keep=("tag",)).groupBy("tag").agg(F.first("score").alias("score"))
    base = word_baseline.score(spark, docs, docs.where(~held_out), keep=("doc_id", "tag"))
    return base.join(scores, "tag").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document, named by its smallest id."""
    return near_copies.near_copy_groups(spark, _table(spark, folder, "documents"))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in another document too, exactly or with few changes."""
    return passages.shared_passages(spark, _table(spark, folder, "documents"))


def tokenize(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document.

    ``tokenizer`` is a byte-level BPE file, by default ``byte_bpe_50k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = bpe.decode(bpe.encode(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def delete_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier document, or an earlier part of it, has."""
    return repeated_lines.delete_copies(spark, _table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes all quality rules."""
    counts = {"n_words": quality.word_counts, "word_chars": quality.word_characters, "n_symbols": quality.symbol_counts,
              "n_dup_lines": lambda texts: quality.line_counts(texts)[1], "n_repeat_words": quality.repeated_words}
    judged = quality.cascade(_table(spark, folder, "documents"), counts=counts)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 16 shards whose row counts differ by one at most."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    return sharding.uniform_shards(spark, rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Hosts and paths to block or allow: host, path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page by ``URL_RULES``; pages that no rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return urls.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def align_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a word-piece vocabulary line up in every document.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, by
    default the one that the environment variable ``TOKENIZER_DIR`` names."""
    files = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    rated = token_alignment.rate_links(spark, aligned.withColumn("groups", digest))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def encode_by_ranks(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of the packed ids, and of the bytes they spell, of every document.

    ``ranks`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_tokens.encode(_table(spark, folder, "documents"), ranks, check=True)
    return tokens.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                         F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector has its label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", label, "embedding")
    return hard_negatives.mine(spark, vectors, F.col("id") % 100 == 0)
