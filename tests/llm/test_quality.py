from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from quayside.llm import quality
from tests.llm.helpers import ODD, documents, prose, words


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    w = words(text, fold=False)
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {i + j for i in range(len(w) - 2) if windows[tuple(w[i: i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def corpus() -> list[str | None]:
    rng = random.Random(2)
    texts = ODD + [prose(rng, n) for n in (3, 49, 50, 51, 200, 400)]
    line = prose(rng, 8)
    return texts + ["\n".join([line, "", prose(rng, 60), line, line + " ", line]), "# $ % a b " * 40, "same three words " * 30]


def test_counts_match_plain_python(spark):
    counts = {"words": quality.word_counts, "chars": quality.word_characters, "symbols": quality.symbol_counts,
              "again": lambda t: quality.line_counts(t)[1], "repeated": quality.repeated_words}
    got = quality.cascade(documents(spark, corpus()), counts=counts).collect()
    assert {r["doc_id"]: tuple(r[1:6]) for r in got} == {i: plain_counts(t) for i, t in enumerate(corpus())}


def test_the_order_of_rules_never_changes_the_verdict():
    texts = pa.array(corpus())
    every = {tuple((quality.first_rejection(texts, order) < 0).tolist())
             for order in (quality.RULES, quality.RULES[::-1], quality.RULES[3:] + quality.RULES[:3])}
    assert len(every) == 1


def test_later_rules_see_only_what_passed():
    seen = []
    rules = (quality.Rule("all", lambda t: quality.word_counts(t) >= 0), quality.Rule("none", lambda t: seen.append(len(t))))
    assert quality.first_rejection(pa.array(["a", "b"]), rules).tolist() == [0, 0] and not seen


def test_rules_are_ordered_by_rejection_per_cost():
    rules = tuple(quality.Rule(n, quality.word_counts) for n in "abc")
    order = quality.ordered(rules, {"a": (1.0, 0.5), "b": (0.1, 0.2), "c": (0.5, 0.5)})
    assert [r.name for r in order] == ["b", "c", "a"]


def test_prose_is_kept_and_junk_is_not(spark):
    got = {r["doc_id"]: r["kept"] for r in quality.cascade(documents(spark, corpus())).collect()}
    assert [got[i] for i in range(len(ODD) + 3, len(got))] == [True, True, True, True, False, False]
    assert quality.cascade(documents(spark, [])).count() == 0
