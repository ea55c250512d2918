"""Hard negatives equal those of a full comparison."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from quayside.llm import hard_negatives as H


def plain_negatives(rows, anchors, n_pos=5, n_neg=10):
    clean = {i: (l, [math.floor(256 * x) for x in v]) for i, l, v in rows
             if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a in filter(anchors, clean):
        label, vector = clean[a]
        ranked = sorted((-dot(vector, v), i) for i, (_, v) in clean.items() if i != a)
        for s, p in [x for x in ranked if clean[x[1]][0] == label][:n_pos]:
            near = [x for x in ranked if clean[x[1]][0] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:n_neg]
            out += [(a, p, k, n, -s, -t) for k, (t, n) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    rng = random.Random(4)
    vector = lambda: [round(rng.gauss(0.1, 0.4), 1) for _ in range(12)]
    rows = [(i, rng.choice([0, 0, 1, 2]), vector()) for i in range(300)]
    rows += [(300 + i, 0, rows[7][2]) for i in range(20)]  # ties
    rows += [(400, None, vector()), (401, 1, None), (402, 1, [None] * 12), (403, 1, [math.nan] * 12), (404, 1, [math.inf] * 12),
             (405, 9, vector()), (406, 1, []), (410, 1, [0.5, 0.5])]
    df = spark.createDataFrame([*rows, rows[3], rows[10]], "vec_id long, label int, embedding array<float>")
    monkeypatch.setattr(H, "BLOCK", 64)
    monkeypatch.setattr(H, "CHUNK", 7)
    got = H.mine(spark, H.whole_vectors(df.withColumn("id", F.lit("x")), "vec_id", "label", "embedding"), F.col("id") % 10 == 0)
    exact = [(i, l, v and [x if x is None else single(x) for x in v]) for i, l, v in rows]
    assert sorted(map(tuple, got.collect())) == plain_negatives(exact, lambda i: i % 10 == 0)
    assert H.mine(spark, H.whole_vectors(df.limit(0), "vec_id", "label", "embedding"), F.col("id") % 10 == 0).count() == 0


def single(x: float) -> float:
    """The 32-bit value that a column of floats holds."""
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]
