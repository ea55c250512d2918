from __future__ import annotations

import random

from quayside.llm import decontamination, repeated_lines
from tests.llm.helpers import ODD, changed, documents, prose, shingles, words


def item_shingles(text: str | None) -> set:
    return shingles(text)


def holds(text: str | None, item: str | None) -> float:
    """Share of the item's shingles in the text."""
    want = item_shingles(item)
    if not want:
        return 0.0
    k, w = len(next(iter(want))), words(text)
    return len(want & {tuple(w[i: i + k]) for i in range(len(w) - k + 1)}) / len(want)


def test_contained_items_equal_those_found_by_comparing_all(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (1, 3, 5, 6, 9, 14, 30, 55, 200)] + [None, "", "one two"]
    texts = list(ODD)
    for item in items[:9] * 4:
        texts.append(prose(rng, rng.randint(0, 900)) + " " + changed(rng, item, rng.choice([0, 0, 0.02, 0.05, 0.1])) + " " + prose(rng, 40))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.contained_items(documents(spark, texts), bench)
    want = {(d, i): holds(t, x) for d, t in enumerate(texts) for i, x in enumerate(items)}
    assert {(r["doc_id"], r["item_id"]): round(r["containment"], 9) for r in got.collect()} == {
        k: round(v, 9) for k, v in want.items() if v >= 0.75}
    assert decontamination.contained_items(documents(spark, texts), bench.limit(0)).count() == 0
    assert decontamination.contained_items(documents(spark, []), bench).count() == 0


def without_copies(texts: list[str | None], least: int) -> list[tuple[str | None, int]]:
    """Texts without runs of lines that start at an earlier line too, found by trying every pair of lines."""
    where = [(d, i) for d, t in enumerate(texts) if t is not None for i in range(len(t.split("\n")))]
    lines = {(d, i): x for d, t in enumerate(texts) if t is not None for i, x in enumerate(t.split("\n"))}
    gone = set()
    for n, (d, i) in enumerate(where):
        best = 0
        for e, j in where[:n]:
            k = 0
            while lines.get((d, i + k)) is not None and lines.get((d, i + k)) == lines.get((e, j + k)):
                k += 1
            best = max(best, k)
        if sum(len(lines[d, i + k]) for k in range(best)) >= least:
            gone |= {(d, i + k) for k in range(best)}
    return [(t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone),
             sum(d == e for e, _ in gone)) for d, t in enumerate(texts)]


def test_short_lines_are_deleted_as_one_run(spark):
    three, menu = "\n".join(c * 19 for c in "abc"), "\n".join(c * 9 for c in "uvwxyz")
    texts = [f"{i} first\n{run}\n{i} last" for i, run in enumerate([three, three, menu, menu, menu])]
    texts.append("\n".join(["own", "a" * 19, "b" * 19, "own too"]))  # 38 characters
    got = repeated_lines.delete_copies(spark, documents(spark, texts))
    assert [r["deleted"] for r in sorted(got.collect())] == [0, 3, 0, 6, 6, 0]


def test_deleted_lines_equal_those_found_by_trying_all_pairs(spark):
    rng = random.Random(9)
    lines = [prose(rng, 1 + i % 3).replace("\n", " ") for i in range(12)] + [""]
    texts: list[str | None] = [None, "", "\n\n", "x" * 50, "x" * 50, ("same line again\n" * 9)[:-1]]
    texts += ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14))) for _ in range(40)]
    texts += [texts[20], "new\n" + texts[21] + "\nend"]
    got = repeated_lines.delete_copies(spark, documents(spark, texts))
    assert got.columns == ["doc_id", "text", "size", "lines", "deleted"]
    assert [(r["text"], r["deleted"]) for r in sorted(got.collect())] == without_copies(texts, 40)
    assert repeated_lines.delete_copies(spark, documents(spark, [])).count() == 0
