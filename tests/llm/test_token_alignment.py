"""Alignments equal those found by walking over both token sequences byte by byte."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from quayside.llm import token_alignment as A
from quayside.llm.bpe import byte_letters
from tests.llm.helpers import ODD, documents, prose

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_groups(text, a, b):
    """Groups of both sides' ids, from plain lists of (id, bytes); none if they spell something else."""
    if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
        return []
    ends = [{e: i + 1 for i, e in enumerate(accumulate(len(t) for _, t in side))} for side in (a, b)]
    out, i, j = [], 0, 0
    for e in sorted(ends[0].keys() & ends[1].keys()):
        k, m = ends[0][e], ends[1][e]
        out.append(([x for x, _ in a[i:k]], [x for x, _ in b[j:m]]))
        i, j = k, m
    return out


def plain_alignments(texts):
    """Groups of every text by both libraries alone."""
    byte, tok, sp = byte_letters(), Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    tok.encode_special_tokens = True
    with open(A_FILE, encoding="utf-8") as f:
        names = {i: t for t, i in json.load(f)["model"]["vocab"].items()}
    piece = lambda i: bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace("▁", " ").encode()
    return [plain_groups(t, [(i, bytes(byte[c] for c in names[i])) for i in tok.encode(" " + (t or ""), add_special_tokens=False).ids],
                         [(i, piece(i)) for i in sp.encode(t or "")]) for t in texts]


def written(groups) -> str:
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_alignments_and_counts_equal_a_plain_walk(spark):
    rng = random.Random(2)
    texts = [t for t in ODD if t is None or len(t) < 1000] + [prose(rng, 40) for _ in range(12)] + ["漢字 é😀", "naïve façade", " lead", "a  b", "<s> x", "<|endoftext|>"]
    texts += ["".join(rng.choice("ab set1.é漢") for _ in range(30)) for _ in range(40)]
    groups = plain_alignments(texts)
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(p for x in links for p in x)
    top = {}
    for (x, _), n in counts.items():
        top[x] = max(n, top.get(x, 0))
    for shared in (1_000_000, 50):
        got = A.rate_links(spark, A.align(documents(spark, texts), A_FILE, B_FILE, keep=("doc_id", "size")), shared).collect()
        assert len(got) == len(texts)
        for r in got:
            g, x = groups[r["doc_id"]], links[r["doc_id"]]
            assert r["groups"] == written(g)
            assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (
                sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(x.values()))
            assert r["count_sum"] == sum(n * counts[p] for p, n in x.items())
            assert r["n_best"] == sum(n for p, n in x.items() if counts[p] == top[p[0]])
    assert sum(len(g) > 0 for g in groups) > 40
    assert A.rate_links(spark, A.align(documents(spark, []), A_FILE, B_FILE)).count() == 0


def test_long_texts_are_encoded_word_by_word_without_a_trace(spark):
    sides = A.Sides(open(A_FILE, encoding="utf-8").read(), open(B_FILE, "rb").read())
    text = prose(random.Random(1), 40_000)
    (a, _), (b, _) = sides.tokens([text])
    assert a.tolist() == Tokenizer.from_file(A_FILE).encode(" " + text, add_special_tokens=False).ids
    assert b.tolist() == sentencepiece.SentencePieceProcessor(model_file=B_FILE).encode(text)
    aligned = A.align(documents(spark, [text, "word " * 30_000, "x" * 300_000]), A_FILE, B_FILE).collect()
    assert [r["n_a"] > 0 for r in aligned] == [True] * 3
