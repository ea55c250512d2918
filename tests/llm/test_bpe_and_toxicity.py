from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from quayside.llm import bpe, toxicity
from tests.llm.helpers import ODD, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_match_the_tokenizers_library_and_decode_to_the_text(spark):
    rng = random.Random(7)
    texts = ODD + ["a" * n for n in range(1, 40)] + [prose(rng, 80) for _ in range(20)]
    texts += ["".join(rng.choice("ab \n'set1.é漢😀\x1c") for _ in range(60)) for _ in range(300)]
    texts += ["x<|endoftext|> y<|endoftext|>", "  two  spaces \n \n ends "]
    tokens = bpe.encode(documents(spark, texts), FILE)
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in bpe.decode(tokens, FILE).collect()}
    known = Tokenizer.from_file(FILE)
    assert got == {i: (known.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(texts)}
    assert bpe.encode(documents(spark, []), FILE).count() == 0


def test_words_are_encoded_once_and_common_ones_stay_known():
    rng = random.Random(8)
    automaton, library = bpe.Automaton.load(FILE), Tokenizer.from_file(FILE)
    encoder, encode, met = bpe.Encoder(automaton), automaton.encode_words, []
    automaton.encode_words = lambda words: encode(met.append(w) or w for w in words)
    encoder.known.most = 100
    for _ in range(30):
        texts = [f"common words {prose(rng, 10)} stay, known\n" for _ in range(5)]
        encoder.known.learn(texts)
        for text in texts:
            assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 2 * encoder.known.most
    assert [met.count(w) for w in (b" words", b" stay", b" known")] == [1, 1, 1]


def test_ids_that_spell_no_utf8_decode_to_replacement_characters(spark):
    known = Tokenizer.from_file(FILE)
    half = known.encode("漢", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(half,), (None,), ([],)], "ids array<int>")
    assert [r["text"] for r in bpe.decode(rows, FILE).collect()] == [known.decode(half, skip_special_tokens=False), "", ""]


def labelled(rng: random.Random, n: int) -> tuple[list[str], list[int]]:
    """Prose of which a third has one or two made-up insults in one of its sentences."""
    texts, labels = [], []
    for _ in range(n):
        text, toxic = prose(rng, rng.randint(15, 200)), int(rng.random() < 0.33)
        if toxic:
            w = text.split(" ")
            w[rng.randrange(len(w))] = rng.choice(["blorgen", "vexnit", "vexnits,"])
            text = " ".join(w)
        texts.append(text)
        labels.append(toxic)
    return texts, labels


def test_held_out_documents_are_judged_and_sentences_located(spark):
    rng = random.Random(12)
    texts, labels = labelled(rng, 900)
    docs = documents(spark, texts + ODD)
    truth = spark.createDataFrame([(i, y) for i, y in enumerate(labels[:600])] + [(None, 1), (5000, 0)], "doc_id long, toxic int")
    weights = toxicity.train(docs, truth)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, weights).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(labels[i]) for i in range(600, 900))
    assert right >= 291
    found = toxicity.offending_sentences(docs.where("doc_id between 600 and 899"), weights).collect()
    named = sum("blorgen" in r["sentence"] or "vexnit" in r["sentence"] for r in found)
    assert named >= 0.95 * len(found) > 0
    assert set(toxicity.score(documents(spark, ["a"]), toxicity.train(docs, truth.limit(0))).first()) & {0}
