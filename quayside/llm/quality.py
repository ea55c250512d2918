"""Text quality rules run as a short-circuit cascade.

Each rule rejects some texts at some cost.  A sample tells how long each rule
takes per text and which share it rejects; rules then run in order of rejection
per second, and each rule sees only the texts that all before it let pass.  The
order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import text as T

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def word_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = T.utf8(texts)
    return np.diff(np.searchsorted(T.word_spans(data, offsets)[0], offsets))


def word_characters(texts: pa.Array) -> np.ndarray:
    """Code points inside words."""
    data, offsets = T.utf8(texts)
    return _per_text(~T.SPACE[data] & ((data & 0xC0) != 0x80), offsets)


def symbol_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = T.utf8(texts)
    return _per_text(_SYMBOL[data], offsets)


def lettered_words(texts: pa.Array) -> np.ndarray:
    """Words with at least one letter (any non-ASCII character counts as one)."""
    data, offsets = T.utf8(texts)
    starts, ends = T.word_spans(data, offsets)
    sums = np.concatenate([[0], np.cumsum(_LETTER[data], dtype=np.int64)])
    with_letter = np.concatenate([[0], np.cumsum(sums[ends] > sums[starts])])
    at = np.searchsorted(starts, offsets)
    return with_letter[at[1:]] - with_letter[at[:-1]]


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier line of the text."""
    data, offsets = T.utf8(texts)
    words, _ = T.word_spans(data, offsets)
    cuts = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], cuts + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], cuts]), kind="stable")
    full = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(offsets, starts, "right") - 1
    lines = np.bincount(text, minlength=len(texts))
    keys = T.span_hashes(data, starts, ends, fold=False) + T.mix(text.astype(np.uint64) + np.uint64(1))
    first = np.unique(keys, return_index=True)[1]
    return lines, lines - np.bincount(text[first], minlength=len(texts))


def repeated_words(texts: pa.Array, k: int = 3) -> np.ndarray:
    """Words inside ``k``-word windows that occur twice or more in the text."""
    words, at = T.words_of(texts, fold=False)
    if len(words) < k:
        return np.zeros(len(texts), np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    whole = np.flatnonzero(text[: len(words) - k + 1] == text[k - 1:])
    keys = T.windows(words, k)[whole] + T.mix(text[whole].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice = np.zeros(len(keys), bool)
    twice[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    covered = np.zeros(len(words), bool)
    for i in range(k):
        covered[whole[twice] + i] = True
    return np.bincount(text[covered], minlength=len(texts))


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells for each text of an array whether the rule rejects it."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


#: Rules that leave ordinary prose of any language alone.
RULES = (
    Rule("too_few_words", lambda t: word_counts(t) < 50),
    Rule("word_length", lambda t: ~_within(word_characters(t), word_counts(t), 2, 20)),
    Rule("symbols", lambda t: 10 * symbol_counts(t) > word_counts(t)),
    Rule("few_letters", lambda t: 10 * lettered_words(t) < 6 * word_counts(t)),
    Rule("duplicate_lines", lambda t: (lambda lines, again: 2 * again > lines)(*line_counts(t))),
    Rule("repeated_phrases", lambda t: 100 * repeated_words(t) > 50 * word_counts(t)),
)


def _within(total: np.ndarray, n: np.ndarray, low: int, high: int) -> np.ndarray:
    return (total >= low * n) & (total <= high * n)


def measure(sample: list[pa.Array], rules: tuple[Rule, ...]) -> dict[str, tuple[float, float]]:
    """Seconds per text and rejected share of each rule over the sampled texts."""
    n, out = max(1, sum(map(len, sample))), {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(int(rule.rejects(x).sum()) for x in sample)
        out[rule.name] = ((time.perf_counter() - began) / n, rejected / n)
    return out


def ordered(rules: tuple[Rule, ...], measured: dict[str, tuple[float, float]]) -> tuple[Rule, ...]:
    """Rules by rejected share per second, highest first; equals keep their order."""
    return tuple(sorted(rules, key=lambda r: -measured[r.name][1] / max(measured[r.name][0], 1e-12)))


def first_rejection(texts: pa.Array, rules: tuple[Rule, ...]) -> np.ndarray:
    """Index of the first rule that rejects each text, or -1; later rules skip rejected texts."""
    by = np.full(len(texts), -1)
    alive = np.arange(len(texts))
    for i, rule in enumerate(rules):
        if not len(alive):
            break
        bad = rule.rejects(texts.take(pa.array(alive)))
        by[alive[bad]] = i
        alive = alive[~bad]
    return by


def cascade(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
            counts: dict[str, Callable[[pa.Array], np.ndarray]] | None = None,
            rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> DataFrame:
    """Each document's ``keep`` columns, the asked ``counts`` of its text and ``kept``.

    ``kept`` is true where no rule rejects the text.  At most ``sample_rows``
    sampled texts, measured in one task, set the order of the rules.  A NULL text
    counts as empty; repeated rows are judged one by one; an empty table gives an
    empty result."""
    counts = counts or {}

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = measure([b.column(0) for b in T.slices(batches, "text")], rules)
        yield pa.RecordBatch.from_pylist([{"name": k, "cost": c, "share": s} for k, (c, s) in found.items()])

    sample = docs.select(F.col(text).alias("text")).sample(0.05, seed=11).limit(sample_rows)
    found = sample.mapInArrow(measured, "name string, cost double, share double").collect()
    # An empty sample runs no task, or runs one that reports nothing rejected.
    order = ordered(rules, {r.name: (0.0, 0.0) for r in rules} | {r["name"]: (r["cost"], r["share"]) for r in found})

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "_text"):
            texts = batch.column("_text")
            columns = [batch.column("_row"), *(pa.array(f(texts), pa.int64()) for f in counts.values()),
                       pa.array(first_rejection(texts, order) < 0)]
            yield pa.RecordBatch.from_arrays(columns, ["_row", *counts, "_kept"])

    rows = docs.select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    fields = "".join(f", `{c}` long" for c in counts)
    out = rows.mapInArrow(judged, f"_row {kind}{fields}, _kept boolean")
    return out.select("_row.*", *counts, F.col("_kept").alias("kept"))
