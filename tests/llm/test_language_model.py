from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm import language_model, word_baseline
from tests.llm.helpers import ODD, documents, prose, words


def corpus(n: int) -> list[str]:
    rng = random.Random(31)
    return [prose(rng, rng.randint(5, 120)) for _ in range(n)]


def plain_log10(training: list[str], text: str) -> float:
    """Prediction by partial matching with exclusion, byte by byte with dictionaries."""
    order, follow = language_model.ORDER, {}
    pieces = lambda t: bytes([255] * order) + "".join(c.lower() if c.isascii() else c for c in t).encode() + b"\xfe"
    for t in map(pieces, training):
        for i in range(order, len(t)):
            for k in range(order + 1):
                follow.setdefault(t[i - k: i], Counter())[t[i]] += 1
    out, t = 0.0, pieces(text)
    for i in range(order, len(t)):
        excluded: set[int] = set()
        for k in range(order, -1, -1):
            n = {b: c for b, c in follow.get(t[i - k: i], {}).items() if b not in excluded}
            if t[i] in n:
                out += math.log10(n[t[i]] / (sum(n.values()) + len(n)))
                break
            if n:
                out += math.log10(len(n) / (sum(n.values()) + len(n)))
            excluded |= set(n)
        else:
            out -= math.log10(256 - len(excluded))
    return out


def test_scores_match_a_plain_implementation_for_any_number_of_frequent_grams(spark):
    training = [*corpus(60), None]
    texts = [*training, *ODD[:8], "A completely DIFFERENT text: 漢", *corpus(70)[60:]]
    want = [plain_log10([t or "" for t in training], t or "") for t in texts]
    for most in (1, 10_000):
        got = language_model.score(spark, documents(spark, texts), F.col("doc_id") < len(training), most=most)
        scores = {r["doc_id"]: r["score"] for r in got.collect()}
        assert np.allclose([scores[i] for i in range(len(texts))], want)


def test_branches_of_the_trie_score_like_the_whole_trie(spark):
    counts = language_model.count_grams(documents(spark, corpus(60)), "text", F.col("doc_id") % 3 > 0)
    rows = counts.toArrow()
    keys, n = rows["gram"].to_numpy().view(np.uint64), rows["count"].to_numpy()
    want = dict(zip(keys.tolist(), language_model.Trie(keys[n > 0], n[n > 0]).log10(keys).tolist()))
    got = {r["gram"]: r["log10"] for r in language_model.score_grams(counts, branch_size=100).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[g], want[g]) for g in want)


def test_probabilities_of_a_position_add_up_to_one():
    keys, _ = language_model.grams(pa.array(corpus(40)))
    trie = language_model.Trie(*np.unique(keys, return_counts=True))
    for context in (b"kalomi", b"zzzzzz", b"zzzzka", b"\xff" * 6):
        keys = (int.from_bytes(context) << 8) + np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** trie.log10(keys)).sum(), 1)


def test_scores_without_training_texts_or_documents(spark):
    score = lambda texts: language_model.score(spark, documents(spark, texts), F.lit(False)).collect()
    assert all(math.isfinite(r["score"]) for r in score(["a", None])) and score([]) == []


def test_word_scores_match_plain_python_for_any_number_of_frequent_words(spark):
    training, texts = corpus(50), ODD[:8] + corpus(60)[45:]
    counts = Counter(w for t in training for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    want = {i: (len(words(t)) + 1, sum(counts[w] > 0 for w in [*words(t), None]), total,
                round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*words(t), None]), 6))
            for i, t in enumerate(texts)}
    for most in (1, 10_000):
        got = word_baseline.score(spark, documents(spark, texts), documents(spark, training), most=most).collect()
        assert {r["doc_id"]: (*r[1:4], round(r["base_score"], 6)) for r in got} == want
