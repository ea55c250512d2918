from __future__ import annotations

import random

from tests.conftest import data_dir
from tests.llm.helpers import changed, prose

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_drops_what_it_should(spark):
    rng = random.Random(21)
    folder = data_dir("sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first()["text"]
    base, leaked = prose(rng, 200).replace("\n", " "), prose(rng, 100) + " " + item
    texts = [base, changed(rng, base, 0.02), leaked, None, "", prose(rng, 50), "copied line " * 8 + "\n" + prose(rng, 40), "copied line " * 8]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(0, base, "en", "s", len(base))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        left[name] = sorted(r["doc_id"] for r in out.collect())
        assert name == "tokens" or out.columns == docs.columns
    assert left == {"toxicity": [0, 0, 1, 2, 3, 4, 5, 6, 7], "repeated_lines": [0, 0, 1, 2, 3, 4, 5, 6],
                    "near_copies": [0, 2, 3, 4, 5, 6, 7], "decontamination": [0, 0, 1, 3, 4, 5, 6, 7], "tokens": [0, 0, 1, 2, 3, 4, 5, 6, 7]}


def test_all_stages_run_in_order(spark):
    got = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert got.columns == ["doc_id", "lang", "source", "ids", "n_tokens"] and 100 < got.count() < 200
