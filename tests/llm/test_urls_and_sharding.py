from __future__ import annotations

import random
import re

from quayside.llm import sharding, urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("example.org", "", "block"), ("b.example.org", "/x", "allow"), (None, "/", "block")]
URLS = [None, "", "no scheme", "http://", "http://NET/", "https://a.Example.NET/en/1?q=/de/", "http://example.net/en", "http://x.net#/",
        "http://x.net", "ftp://example.com/de/a/b", "http://notexample.com/de/", "http://a.b.example.org/xyz", "http://example.org?x",
        "http://éxample.net/\n/en", "a://b://c.net/", "http://x.org/fr/" + "y/" * 5000, "http://" + "a." * 3000 + "net/", "http://x.net:80/"]


def plain_verdict(url: str | None) -> tuple[str, str, str | None, str]:
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_match_plain_python(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS)], "page_id long, url string, rule string")
    got = urls.filter_urls(pages, rules)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert {r["page_id"]: tuple(r[2:]) for r in got.collect()} == {i: plain_verdict(u) for i, u in enumerate(URLS + URLS)}
    assert {r["verdict"] for r in urls.filter_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert urls.filter_urls(pages.limit(0), rules).count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    rows = spark.range(1003).selectExpr("if(id < 400, 7, id) AS doc_id", "nullif(id % 3, 0) AS shard").repartition(7)
    got = sharding.uniform_shards(spark, rows, shards=16, piece_rows=10).collect()
    by_shard = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(16)}
    assert sorted({len(x) for x in by_shard.values()}) == [62, 63]
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert sorted(r["doc_id"] for r in got) == sorted([7] * 400 + list(range(400, 1003)))
    assert sharding.uniform_shards(spark, rows.limit(0)).count() == 0


def test_the_matrix_has_the_right_sums_and_law():
    for rows in ([0], [5, 0, 11], [100] * 9, [3]):
        m = sharding.communication_matrix(rows, 4, seed=1)
        assert [sum(r) for r in m] == rows
        assert max(map(sum, zip(*m))) - min(map(sum, zip(*m))) <= 1
    rng = random.Random(4)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    mean = sum(draws) / len(draws)
    spread = sum((x - mean) ** 2 for x in draws) / len(draws)
    assert abs(mean - 6) < 0.06 and abs(spread - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
