"""Tokens from a rank file equal those of a separate library, and spell the text again."""

from __future__ import annotations

import os
import random

import numpy as np
import tiktoken

from quayside.llm import byte_tokens as B
from tests.llm.helpers import ODD, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokens_equal_tiktoken_and_spell_the_text(spark):
    rng = random.Random(8)
    texts = ODD + ["a" * n for n in range(1, 40)] + [prose(rng, 80) for _ in range(10)] + [prose(rng, 40_000)]
    texts += ["".join(rng.choice("ab \n'set1.é漢😀\x1c-=") for _ in range(60)) for _ in range(300)]
    texts += ["x<|endoftext|> y", "  two  spaces \n \n ends ", " " * 5000]
    with open(FILE, "rb") as f:
        known = tiktoken.Encoding("own", pat_str=B.WORDS, mergeable_ranks=B.read_ranks(f.read()), special_tokens={})
    docs = documents(spark, texts).withColumnRenamed("size", "tokens")  # a clashing name gives way
    tokens = B.encode(docs, FILE, keep=("doc_id", "tokens"), spans=True, check=True)
    rows = {r["doc_id"]: r for r in B.decode(tokens, FILE).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        ids = np.frombuffer(rows[i]["tokens"], "<u4").tolist()
        assert ids == known.encode_ordinary(t or "")
        assert rows[i]["decoded"] == (t or "").encode() and rows[i]["text"] == (t or "")
        if t and t.isascii() and len(t) < 10**5:
            assert "".join(t[a:b] for a, b in rows[i]["spans"]) == t
    assert B.encode(documents(spark, []), FILE).count() == 0


def test_part_of_a_character_and_unknown_ids_have_a_text(spark):
    with open(FILE, "rb") as f:
        ranks = B.read_ranks(f.read())
    pack = lambda *ids: bytearray(np.array(ids, "<u4").tobytes())
    half = pack(ranks["漢".encode()[:1]])
    got = B.decode(spark.createDataFrame([(half,), (None,), (pack(),), (pack(60_000, ranks[b"a"]),)], "tokens binary"), FILE)
    assert [r["text"] for r in got.collect()] == ["�", "", "", "a"]
