"""Words and word shingles of texts, computed over whole Arrow batches with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Words and shingles are named by 64-bit
fingerprints, so a batch of texts turns into a few flat arrays without a Python
object per word.  With ``fold`` the letters ``A``-``Z`` count as ``a``-``z``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer word or text is still hashed whole.
BLOCK = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK + 1), _powers(_UNBASE, BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so equality is kept."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a string column and the offsets of each (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; words never cross from one text to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit fingerprints of the byte spans, in order; spans are sorted and disjoint."""
    values = _FOLDED if fold else _BYTE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        n = int(ends[j - 1] - first)
        up, down = (_UP, _DOWN) if n <= BLOCK else (_powers(_BASE, n + 1), _powers(_UNBASE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[first: first + n]] * up[:n], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


def words_of(column: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of a string column and the word offsets of each text."""
    data, offsets = utf8(column)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends, fold), np.searchsorted(starts, offsets)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text or list items, to bound a task's memory."""
    for batch in batches:
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        lengths = measure(values).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(lengths.astype(np.int64)) // size
        edges = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [batch.num_rows]])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b > a:
                yield batch.slice(a, b - a)


def windows(words: np.ndarray, k: int) -> np.ndarray:
    """Fingerprints of the ``k``-word windows that start at each word but the last ``k - 1``."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, k):
        out = out * np.uint64(_BASE) + words[i: i + n]
    return mix(out)


def _short(words: np.ndarray) -> np.uint64:
    """Fingerprint of a whole word sequence shorter than a shingle."""
    h = len(words)
    for w in words.tolist():
        h = (h * _BASE + w + 1) % 2**64
    return mix(np.array([h], np.uint64))[0]


def shingles_of(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingles of each text, ascending, and the offsets of each text.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none."""
    words, at = words_of(column)
    out = list(_shingle_sets(words, at, k))
    sizes = np.fromiter(map(len, out), np.int64, len(out))
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum(sizes)])


def _shingle_sets(words: np.ndarray, at: np.ndarray, k: int) -> Iterator[np.ndarray]:
    every = windows(words, k)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= k:
            s = np.sort(every[a: b - k + 1])
            yield s[np.concatenate([[True], s[1:] != s[:-1]])]
        else:
            yield np.array([_short(words[a:b])] if b > a else [], np.uint64)
