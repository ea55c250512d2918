"""Byte-level BPE from a rank file, run by the ``tokenizers`` library over Arrow batches.

A rank file lists every token's bytes, in the order in which the tokens were learnt.
The library takes printable letters instead of bytes and a list of merges, so both are
derived once: every byte has its letter, and a token's merge is the pair of earlier
tokens that its bytes come to when all earlier merges are made.  Tasks receive the
finished tokenizer, whose size is that of the vocabulary.

A word is encoded once per task and looked up from then on.

Decoding goes the other way: it looks up each token's bytes and joins them, so a
character that was split between tokens is whole again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm import text as T
from quayside.llm.bpe import byte_letters

#: The split into words that this kind of vocabulary is made for.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between other characters; every split into words cuts before it.
CUT = re.compile(r" (?<=\S )(?=\S)")
#: Characters that the library encodes at once, where it has a choice.
PART = 1 << 16
#: Tokens remembered by a task before it starts afresh.
REMEMBERED = 2_000_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token ids by the tokens' bytes from a rank file: one base64 token and its id per line."""
    return {base64.b64decode(token): int(i) for token, i in map(bytes.split, content.splitlines()) if token}


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens that merge into ``token``; None if its bytes never come to two."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        i = joined.index(min(joined))
        if joined[i] >= ranks[token]:
            return None
        parts[i: i + 2] = [parts[i] + parts[i + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def build_tokenizer(ranks: dict[bytes, int], words: str = WORDS) -> str:
    """A tokenizer for the ranks, as the JSON text from which the library loads it."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letter = {bytes([b]): c for c, b in byte_letters().items()}
    spelled = lambda token: "".join(letter[token[i: i + 1]] for i in range(len(token)))
    merges = [merge_of(t, ranks) for t in sorted(ranks, key=ranks.__getitem__) if len(t) > 1]
    model = models.BPE({spelled(t): i for t, i in ranks.items()}, [(spelled(a), spelled(b)) for a, b in filter(None, merges)],
                       ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(words), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


def load(content: str):
    """The library's tokenizer from its JSON text; strings of special tokens are ordinary text to it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer


_words: dict[tuple[str, bool], Words] = {}


def _known_words(content: str, table: pa.LargeBinaryArray, spans: bool) -> Words:
    """One tokenizer and memory of words per Python worker."""
    if (content, spans) not in _words:
        _words.clear()
        _words[content, spans] = Words(library_encoder(load(content), table, spans=spans))
    return _words[content, spans]


Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def runs(rows: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``rows`` with the given begins and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return rows[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class Words:
    """Tokens of the words met so far, so that a word is encoded once and not wherever it stands.

    Each of the ``encoders`` gives the tokens of a list of words, a number or a row of
    numbers each, and how many each word has."""

    def __init__(self, *encoders: Encode):
        self.encoders, self.place, self.held = encoders, {}, 0

    def tokens(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """By encoder: tokens of all words in a row, and how many each word has."""
        if not self.place or self.held > REMEMBERED:
            self.place, self.known = {}, [(encode([])[0], np.zeros(1, np.int64)) for encode in self.encoders]
        new = [w for w in dict.fromkeys(words) if w not in self.place]
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            fresh = [encode(new) for encode in self.encoders]
            self.known = [(np.concatenate([rows, more]), np.concatenate([at, at[-1] + np.cumsum(sizes)]))
                          for (rows, at), (more, sizes) in zip(self.known, fresh)]
            self.held = sum(len(rows) for rows, _ in self.known)
        places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        out = []
        for rows, at in self.known:
            sizes = at[places + 1] - at[places]
            out.append((runs(rows, at[places], sizes), sizes))
        return out


def library_encoder(tokenizer, table: pa.LargeBinaryArray, before: str = "", spans: bool = False) -> Encode:
    """Encodes words by a tokenizer of the library: each token's id, with ``spans`` also its begin and end in characters.

    ``table`` holds the tokens' bytes.  The library has much to do per text, so words that
    begin with a single space are encoded many at a time and told apart by their bytes."""
    spelled = np.diff(np.frombuffer(table.buffers()[1], np.int64)[: len(table) + 1])
    encode_batch = tokenizer.encode_batch if spans else tokenizer.encode_batch_fast
    count = lambda values, n: np.fromiter(values, np.int64, n)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts, n = [before + w for w in words], len(words)
        joins = np.fromiter([len(t) > 1 and t[0] == " " and not t[1].isspace() and not t[-1].isspace() for t in texts], bool, n)
        order = np.argsort(~joins, kind="stable")
        texts = [texts[i] for i in order.tolist()]
        chars = count(map(len, texts), n)
        # Words of one piece are encoded together; one that cannot be joined is a piece of its own.
        piece = np.where(np.arange(n) < joins.sum(), np.cumsum(chars) // PART, chars.sum() + np.arange(n))
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        last = np.append(first[1:], n) if n else first
        found = encode_batch(["".join(texts[a:b]) for a, b in zip(first.tolist(), last.tolist())], add_special_tokens=False)
        rows = np.concatenate([np.zeros(0, np.int32), *[np.array(e.ids, np.int32) for e in found]])
        ends = np.cumsum(count(map(len, map(str.encode, texts)), n))
        sizes = np.diff(np.searchsorted(np.cumsum(spelled[rows]), ends, "right"), prepend=0)
        if spans:
            within = np.cumsum(chars) - chars
            shift = np.repeat(within - np.repeat(within[first], last - first), sizes)
            where = np.concatenate([np.zeros((0, 2), np.int64), *[np.array(e.offsets).reshape(-1, 2) for e in found]])
            rows = np.column_stack([rows, where - shift[:, None]]).astype(np.int32)
        back = np.argsort(order)
        return runs(rows, (np.cumsum(sizes) - sizes)[back], sizes[back]), sizes[back]

    return encode


def sums(sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Running sum of ``sizes`` at the places ``at``, from 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[at]


def encode_texts(known: Words, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Token ids of all texts in a row, where each text's begin (and the last ends), and their character spans, if known."""
    words, at = [], [0]
    for text in texts:
        first, *more = CUT.split(text)
        words += [first, *[" " + w for w in more]]
        at.append(len(words))
    (rows, sizes), = known.tokens(words)
    if rows.ndim == 1:
        return rows, sums(sizes, at), None
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(lengths) - lengths - np.repeat(sums(lengths, at[:-1]), np.diff(at))
    return rows[:, 0], sums(sizes, at), rows[:, 1:] + np.repeat(begins, sizes)[:, None].astype(np.int32)


def token_bytes(ranks: dict[bytes, int]) -> pa.LargeBinaryArray:
    """The bytes of every token by its id; ids without a token have none."""
    spelled = {i: token for token, i in ranks.items()}
    return pa.array([spelled.get(i, b"") for i in range(max(spelled, default=-1) + 1)], pa.large_binary())


def join_tokens(table: pa.LargeBinaryArray, ids: np.ndarray, at: np.ndarray) -> pa.LargeBinaryArray:
    """The joined bytes of each run of ids; ``at`` says where the runs begin, and where the last ends."""
    joined = table.take(pa.array(ids))
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[joined.offset: joined.offset + len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(ends[at].copy()), data or pa.py_buffer(b"")])


def encode(docs: DataFrame, ranks: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), spans: bool = False,
           check: bool = False) -> DataFrame:
    """Each document's ``keep`` columns with its tokens, for a rank file at the path ``ranks``.

    Added columns: ``tokens``, the ids as little-endian unsigned 32-bit integers in a
    row; with ``spans`` also ``spans``, the begin and end of each token in characters
    (of the whole character for a token that holds only a part of one); with ``check``
    also ``decoded``, the bytes that these tokens spell.  Strings of special tokens are
    ordinary text.  NULL and empty texts have no tokens; repeated rows are encoded
    one by one; a kept column with the name of an added one gives way to it."""
    with open(ranks, "rb") as f:
        known = read_ranks(f.read())
    shared = docs.sparkSession.sparkContext.broadcast((build_tokenizer(known), token_bytes(known)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, table = shared.value
        known = _known_words(content, table, spans)
        for batch in T.slices(batches, "_text", 1 << 20):
            ids, at, where = encode_texts(known, [t or "" for t in batch.column("_text").to_pylist()])
            data = pa.py_buffer(ids.astype("<u4"))
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at * 4), data])
            out = {"_row": batch.column("_row"), "tokens": packed.cast(pa.binary())}
            if spans:
                pairs = pa.FixedSizeListArray.from_arrays(pa.array(where.reshape(-1)), 2).cast(pa.list_(pa.int32()))
                out["spans"] = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pairs)
            if check:
                out["decoded"] = join_tokens(table, ids, at).cast(pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    added = {"tokens": "binary"} | ({"spans": "array<array<int>>"} if spans else {}) | ({"decoded": "binary"} if check else {})
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[c for c in keep if c not in added]).alias("_row"), F.col(text).alias("_text"))
    schema = ", ".join([f"_row {rows.schema['_row'].dataType.simpleString()}", *[f"{c} {t}" for c, t in added.items()]])
    return rows.mapInArrow(encoded, schema).select("_row.*", *added).drop("_")


def decode(tokens: DataFrame, ranks: str, column: str = "tokens", result: str = "text") -> DataFrame:
    """All columns with the text that the ids in ``column`` (packed as by ``encode``) spell, in ``result``.

    Bytes that are no UTF-8, such as part of a character, become U+FFFD; no ids give
    an empty text, and ids that the vocabulary lacks give nothing."""
    with open(ranks, "rb") as f:
        table = token_bytes(read_ranks(f.read()))
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in T.slices(batches, "_tokens", 1 << 20):
            packed = batch.column("_tokens").fill_null(b"")
            at = np.concatenate([[0], np.cumsum(pc.binary_length(packed).to_numpy(zero_copy_only=False) // 4)])
            ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4").astype(np.int64)
            known = ids < len(table)
            spelled = join_tokens(table, ids[known], np.concatenate([[0], np.cumsum(known)])[at])
            texts = pa.array([x.decode("utf-8", "replace") for x in spelled.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("_row"), texts], ["_row", "_text"])

    rows = tokens.select(F.struct(F.lit(0).alias("_"), *[c for c in tokens.columns if c != result]).alias("_row"), F.col(column).alias("_tokens"))
    kind = rows.schema["_row"].dataType.simpleString()
    return rows.mapInArrow(decoded, f"_row {kind}, _text string").select("_row.*", F.col("_text").alias(result)).drop("_")
