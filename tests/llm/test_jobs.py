"""The corpus jobs over whole tables, column by column against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quayside.llm import byte_tokens, jobs
from tests.conftest import data_dir
from tests.llm.test_hard_negatives import plain_negatives
from tests.llm.test_token_alignment import A_FILE, plain_alignments, written

WORD = re.compile("[^\x20\x09-\x0d]+")
sha = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def _by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_tokens_of_both_encoders(spark, texts):
    library = Tokenizer.from_file(A_FILE)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        ranked = tiktoken.Encoding("own", pat_str=byte_tokens.WORDS, mergeable_ranks=byte_tokens.read_ranks(f.read()), special_tokens={})
    first, second = (_by_id(job(spark, data_dir("sf0.001"))) for job in (jobs.tokenize, jobs.encode_by_ranks))
    assert first.keys() == second.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert tuple(first[i]) == (i, len(ids), sha(",".join(map(str, ids)).encode()),
                                   sha(library.decode(ids, skip_special_tokens=False).encode()))
        ids = ranked.encode_ordinary(text)
        assert tuple(second[i]) == (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text.encode()))


def test_token_alignment(spark, texts):
    groups = dict(zip(texts, plain_alignments(texts.values())))
    links = {i: Counter((x, y) for a, b in g for x in a for y in b) for i, g in groups.items()}
    counts = Counter(p for x in links.values() for p in x)
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    got = _by_id(jobs.align_tokens(spark, data_dir("sf0.001")))
    for i, g in groups.items():
        x = links[i]
        assert tuple(got[i]) == (
            i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(x.values()),
            sum(n for p, n in x.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in x.items()),
            sha(written(g).encode()) if g else "")


def test_hard_negatives(spark):
    rows = [(i, (l + 1) % 10 if i % 7 == 0 and l is not None else l, v) for i, l, v in spark.read.parquet(
        f"{data_dir('sf0.001')}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    got = jobs.mine_hard_negatives(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, got)) == plain_negatives(rows, lambda i: i % 100 == 0) and got


def test_folds_and_word_frequencies(spark, texts):
    tokens = {i: [w.encode().lower() for w in WORD.findall(t)] + [None] for i, t in texts.items()}
    held_out = {i: crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, ws in tokens.items() if not held_out[i] for w in ws)
    total = counts.total()
    for i, r in _by_id(jobs.score_language_model(spark, data_dir("sf0.001"))).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out[i], len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    for i, r in _by_id(jobs.score_toxicity(spark, data_dir("sf0.001"))).items():
        assert r["held_out"] == (crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)


def test_quality_counts_and_shards(spark, texts):
    shards = _by_id(jobs.shard_documents(spark, data_dir("sf0.001")))
    slots = {}
    for i, r in _by_id(jobs.judge_quality(spark, data_dir("sf0.001"))).items():
        text, words = texts[i], WORD.findall(texts[i])
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r["kept"])
        s = shards[i]
        assert (s["size"], s["text_crc32"], s["law"], s["grown_shard"]) == (len(text.encode()) + 1, crc32(text.encode()), "rows", None)
        slots.setdefault(s["shard"], []).append(s["slot"])
    assert sorted(slots) == list(range(16)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_page_verdicts(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet").select("page_id", "url").collect()
    got = _by_id(jobs.filter_pages(spark, data_dir("sf0.001")), "page_id")
    for page, url in pages:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h) + len(p), h + p, v) for h, p, v in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (got[page]["host"], got[page]["path"], got[page]["rule"], got[page]["verdict"]) == (host, path, rule, verdict)
