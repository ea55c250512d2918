"""Made-up documents for the corpus tests, and plain statements of words and shingles."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SPACE = " \t\n\r\v\f"


def words(text: str | None, fold: bool = True) -> list[str]:
    """Words by ASCII white space; ``A``-``Z`` lower-cased on request."""
    raw = (text or "").encode().split()
    return [(w.lower() if fold else w).decode() for w in raw]


def shingles(text: str | None, k: int = 5) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[i: i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()


def prose(rng: random.Random, n: int) -> str:
    """Invented words, a sentence every dozen or so."""
    out = []
    for i in range(n):
        word = "".join(rng.choice(["ka", "lo", "mi", "ten", "ru", "é", "sa"]) for _ in range(rng.randint(1, 4)))
        out.append(word + (rng.choice([".", ".\n"]) if i % 12 == 11 else ""))
    return " ".join(out)


def changed(rng: random.Random, text: str, share: float) -> str:
    """The text with a share of its words replaced."""
    return " ".join("zz%d" % rng.randrange(10**6) if rng.random() < share else w for w in text.split(" "))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Rows with a column name that operators also use, to show that they don't mix them up."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")


#: Texts that are empty, blank, short, odd or very long.
ODD = [None, "", " \n\t ", "one", "one two", "One TWO", "a\x0bb\x0cc d e f", "naïve\u00a0no-break\u2028line",
       "word " * 30_000, "x" * 300_000, "tab\tand\nline\r\nends"]
