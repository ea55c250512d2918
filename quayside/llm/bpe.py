"""Byte-level BPE by a test of which tokens may follow each other.

The test is that of an automaton that accepts exactly the token sequences that BPE produces.  It starts
with one arc per byte from every state, and each merge (a, b) adds a gadget:
wherever ``a`` and then ``b`` could follow, an arc for the joined token leads to
a copy of the state behind ``b``, and ``b`` may no longer follow ``a``.  The automaton
is not built as a table: whether it has an arc is worked out from the merges when a
pair of tokens is first met.  Every word has exactly one accepted sequence, and so has
every beginning of it; encoding reads a word once and notes the token that ends at each place.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import text as T

#: The split into words that byte-level BPE vocabularies are made for.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A space before other characters.  The split into words always cuts before it, so the text
#: between two of these is encoded on its own.
CUT = re.compile(r" (?=\S)")
#: A space that is no such cut.
OTHER_SPACE = re.compile(r" (?!\S)")


def byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


LETTERS = byte_letters()

#: Arcs that an automaton keeps before it starts afresh.
MOST_ARCS = 500_000
#: Characters of the longest piece of text whose ids are kept.
LONG = 100
#: Bytes at the begin of a word that the next one may take over.
SHARED = 32


def _raw(token: str) -> bytes:
    return bytes(map(LETTERS.__getitem__, token))


def _vocabulary(path: str) -> tuple[dict, dict[bytes, int], dict[str, int]]:
    """A byte-level BPE file with its ids by the tokens' bytes, and those of its added tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} holds no byte-level BPE vocabulary")
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
        raise ValueError(f"{path}: added tokens that depend on their surroundings are not supported")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return spec, {_raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


@lru_cache(maxsize=1)
def _labels(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in the order of their ids, one after the other, and each token's size."""
    _, ids, special = _vocabulary(path)
    spelled = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
    labels = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    return np.frombuffer(b"".join(labels), np.uint8), np.fromiter(map(len, labels), np.int64, len(labels))


class Automaton:
    """Transitions of the token automaton, built merge by merge.

    ``left`` and ``right`` hold the parts of each joined token and ``born`` the
    number of its merge (0 for bytes); ``barred`` holds the merge that took an arc
    away.  Arcs are worked out from these on first use and then kept in a table."""

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.special = special
        self.labels = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.born = {ids[bytes([b])]: 0 for b in range(256) if bytes([b]) in ids}
        self.barred: dict[tuple[int, int], int] = {}
        for n, (a, b) in enumerate(merges, 1):
            self._add_gadget(n, ids[a], ids[b], ids[a + b])
        self.sizes = [len(self.labels.get(i, b"")) for i in range(max(self.labels, default=-1) + 1)]
        # Behind each beginning of a token: the next byte's token (-1 where none ends) and what is behind that.
        self.spelled: dict[int, tuple[int, dict]] = {}
        steps: dict[bytes, tuple[dict, int, dict]] = {b"": ({}, 0, self.spelled)}
        for label in (t for t, i in ids.items() if i in self.born):
            for end in range(1, len(label) + 1):
                if label[:end] not in steps:
                    steps[label[:end]] = (steps[label[:end - 1]][2], label[end - 1], {})
        none: dict = {}
        for label, (step, byte, behind) in reversed(steps.items()):  # longer ones first
            token = ids.get(label, -1)
            step[byte] = (token if token in self.born else -1, behind or none)
        self.arcs: dict[int, dict[int, bool]] = {}
        self.n_arcs = 0

    def _add_gadget(self, n: int, a: int, b: int, joined: int) -> None:
        self.barred.setdefault((a, b), n)
        if joined not in self.born:
            self.left[joined], self.right[joined], self.born[joined] = a, b, n

    @classmethod
    def load(cls, path: str) -> Automaton:
        """Read a byte-level BPE file of the ``tokenizers`` library."""
        spec, ids, special = _vocabulary(path)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        return cls(ids, [(_raw(a), _raw(b)) for a, b in pairs], special)

    def follows(self, state: int, token: int) -> bool:
        """Whether the finished automaton has an arc for ``token`` behind ``state``, which is then kept in ``arcs``."""
        if self.n_arcs >= MOST_ARCS:
            self.arcs.clear()
            self.n_arcs = 0
        self.n_arcs += 1
        known = self.arcs.setdefault(state, {})[token] = self._had_arc(state, token, len(self.born) + len(self.barred))
        return known

    def _had_arc(self, state: int, token: int, n: int) -> bool:
        """Whether the automaton after merge ``n`` had that arc."""
        while True:
            if self.barred.get((state, token), n + 1) <= n:
                return False
            made, copied = self.born[token], self.born[state]
            if made == copied == 0:
                return True
            if made >= copied:  # the gadget that made the token put its arc where its left part had one
                token, n = self.left[token], made
            else:  # the state was copied from the one behind its right part, before that merge
                state, n = self.right[state], copied - 1

    def encode_words(self, words: Iterable[bytes]) -> Iterator[bytes]:
        """The token ids of each word, as packed 32-bit integers.

        Of the tokens that end at one place of a word just one may stand there: the one that
        may follow the token before it.  So a word is read once, byte by byte, with all tokens
        that have begun and not ended.  Sorted words take over what they share with the last."""
        arcs, sizes, none = self.arcs, self.sizes, {}
        last = b""
        ending = [-1]  # by place: the token that ends there
        begun: list[list] = [[(-1, self.spelled)]]  # by place: tokens that go on there, as the state before them and what is behind
        for word in words:
            at, most = 0, min(len(word), len(last), len(begun) - 1)
            while at < most and word[at] == last[at]:
                at += 1
            del ending[at + 1:], begun[at + 1:]
            going = begun[at]
            for byte in word[at:]:
                ended, still = -1, []
                for state, behind in going:
                    step = behind.get(byte)
                    if step is not None:
                        token, behind = step
                        if token >= 0 and ended < 0 and (
                                state < 0 or (arc := arcs.get(state, none).get(token)) or arc is None and self.follows(state, token)):
                            ended = token
                        if behind:
                            still.append((state, behind))
                still.append((ended, self.spelled))
                ending.append(ended)
                going = still
                if len(begun) < SHARED:
                    begun.append(going)
            taken, at = array("i"), len(word)
            while at:
                taken.append(ending[at])
                at -= sizes[ending[at]]
            taken.reverse()
            last = word
            yield taken.tobytes()


class _Known(dict):
    """Ids, as packed 32-bit integers, of what was met before behind a space; ``words`` holds those of other words.

    Long pieces are not kept, and of more than ``most`` entries only the first half: common
    words are met early.  This bounds the memory."""

    def __init__(self, automaton: Automaton, most: int = 200_000):
        super().__init__()
        self.automaton, self.most, self.words = automaton, most, {}

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():  # one word
            ids, = self.automaton.encode_words([b" " + piece.encode()])
        else:
            ids = self.split(" " + piece)
        return self._add(self, piece, ids)

    def learn(self, texts: list[str]) -> None:
        """Encode the new words of all texts in sorted order, which is faster than one by one."""
        new = [p for p in set().union(*(text.split(" ") for text in texts)).difference(self) if len(p) <= LONG]
        mixed = {piece: WORDS.findall(" " + piece) for piece in new if not piece.isalpha()}
        words = {w[1:] for parts in mixed.values() for w in parts if w[0] == " "}
        spaced = sorted(w for w in words.difference(self).union(new) if w.isalpha())
        if len(self) + len(spaced) + len(mixed) > self.most:
            self._shorten(self)
        self.update(zip(spaced, self.automaton.encode_words(b" " + w.encode() for w in spaced)))
        self.update((piece, b"".join(map(self._word, parts))) for piece, parts in mixed.items())

    def split(self, text: str) -> bytes:
        """Ids of any text, word by word."""
        return b"".join(map(self._word, WORDS.findall(text)))

    def _word(self, word: str) -> bytes:
        if word[0] == " " and word[1:].isalpha():
            return self[word[1:]]
        ids = self.words.get(word)
        if ids is None:
            ids, = self.automaton.encode_words([word.encode()])
            self._add(self.words, word, ids)
        return ids

    def _add(self, known: dict[str, bytes], text: str, ids: bytes) -> bytes:
        if len(text) <= LONG:
            if len(known) >= 2 * self.most:
                self._shorten(known)
            known[text] = ids
        return ids

    def _shorten(self, known: dict[str, bytes]) -> None:
        """Keep the first entries; those with a line end inside hardly come again."""
        kept = dict(islice((item for item in known.items() if "\n" not in item[0]), self.most // 2))
        known.clear()
        known.update(kept)


class Encoder:
    def __init__(self, automaton: Automaton):
        self.automaton, self.known = automaton, _Known(automaton)
        names = sorted(automaton.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit integers; strings of added tokens in it become those tokens."""
        special = self.automaton.special
        if not any(name in text for name in special):
            return self._encode(text)
        return b"".join(array("i", [special[part]]).tobytes() if part in special else self._encode(part)
                        for part in self.special.split(text))

    def _encode(self, text: str) -> bytes:
        first, *more = CUT.split(text) if OTHER_SPACE.search(text) else text.split(" ")
        return self.known.split(first) + b"".join(map(self.known.__getitem__, more))


_encoders: dict[str, Encoder] = {}


def _encoder(content: str) -> Encoder:
    """One encoder per Python worker and vocabulary file."""
    if content not in _encoders:
        _encoders.clear()
        _encoders[content] = Encoder(Automaton.load(content))
    return _encoders[content]


def encode(docs: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's ``keep`` columns with the token ``ids`` of its whole text.

    ``tokenizer`` is the path of a vocabulary file that every executor can read.
    NULL and empty texts have no tokens; repeated rows are encoded one by one."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in T.slices(batches, "_text"):
            texts = [t or "" for t in batch.column("_text").to_pylist()]
            encoder.known.learn(texts)
            ids = list(map(encoder.encode, texts))
            at = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("_row"), lists], ["_row", "_ids"])

    rows = docs.select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    kind = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"_row {kind}, _ids array<int>").select("_row.*", F.col("_ids").alias("ids"))


def decode(tokens: DataFrame, tokenizer: str, ids: str = "ids", result: str = "text") -> DataFrame:
    """All columns with the text that the token ``ids`` spell, in ``result``.

    Bytes that are no UTF-8 become U+FFFD; no ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, sizes = _labels(tokenizer)
        begins = np.cumsum(sizes) - sizes
        for batch in T.slices(batches, "_ids", 1 << 20):
            lists = batch.column("_ids")
            tokens_of = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes[flat])])
            out = data[np.repeat(begins[flat] - ends[:-1], sizes[flat]) + np.arange(ends[-1])]
            at = ends[np.concatenate([[0], np.cumsum(tokens_of)])]
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lists), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(out)])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:  # some text is no UTF-8
                texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("_row"), texts], ["_row", "_text"])

    rows = tokens.select(F.struct(*[c for c in tokens.columns if c != result]).alias("_row"), F.col(ids).alias("_ids"))
    kind = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(decoded, f"_row {kind}, _text string").select("_row.*", F.col("_text").alias(result))
