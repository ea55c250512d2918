"""Groups of documents whose word shingles overlap, by T-occurrence search.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold ``t``.  The exact search goes through four narrowing steps:

1. Documents with equal sets are one set from here on.
2. An index of all shingles, packed by hash range, counts for each set how many of
   its shingles any other set has.  A set that shares less than ``t`` of them
   links with nothing; most texts end here.
3. Shingles that occur in exactly the same sets become one weighted term, which
   shortens the inverted lists without losing an overlap.
4. Every linked pair shares one of the terms that make up the rarest ``1 - t`` part
   of either set.  Sets meet at the home of these terms, which is the smallest set
   that has the term, so that copies of one text meet in few places.  There
   each set is first compared with a few leading ones, which joins most copies.
   DivideSkip finds the partners of sets outside the largest group: short inverted
   lists are merged, the long ones are only looked up for the candidates that this
   leaves, and those that reach the required overlap are linked.  Where very many
   sets meet, they are dealt into blocks, and each pair of blocks is a task's work.

Each meeting place returns a spanning forest of its links, never all pairs;
connected components of these links are the groups.  Which documents link
directly, and with how many others, is not worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm import text as T
from quayside.llm.components import components
from quayside.llm.membership import bit_map, may_hold
from quayside.session import work_folder

#: Bytes of text whose shingles make up one hash range of the index, on average.
RANGE_BYTES = 16 << 20
#: Bytes kept of a shingle hash within its range; enough to tell apart all shingles of a range.
KEPT = 5
#: Parts of a hash range whose shingles are compared one after the other; they are told apart by one byte.
PASSES = 16
#: Sets with one term that meet in one block; more of them are compared block by block, by several tasks.
BLOCK = 2_000
#: Sets that all others are compared with before the search proper.
LEADING = 16
#: Sets that are looked up one by one in long lists.
PROBED = 16
#: Bytes of set contents that leave a task at a time.
CHUNK = 4 << 20


def set_ids(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A fingerprint of each shingle set (0 for an empty one)."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(T.mix(hashes ^ np.uint64(0x5DEECE66D)))])
    sizes = np.diff(at).astype(np.uint64)
    return np.where(sizes > 0, T.mix(sums[at[1:]] - sums[at[:-1]] + sizes), np.uint64(0))


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes()


def _unpack(packed: np.ndarray) -> np.ndarray:
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :KEPT] = packed
    return out.view(np.uint64).ravel()


def index_rows(texts: pa.Array, k: int, ranges: int) -> Iterator[dict]:
    """What a batch of texts adds to each hash range of the index.

    A shingle that several sets of the batch have is known to be shared already,
    so it is listed once and without them, however common it is."""
    hashes, at = T.shingles_of(texts, k)
    ids = set_ids(hashes, at)
    once = np.sort(np.unique(ids, return_index=True)[1])
    once = once[ids[once] != 0]
    chosen = np.zeros(len(ids), bool)
    chosen[once] = True
    owner = np.repeat(np.arange(len(ids)), np.diff(at))
    hashes, owner = hashes[chosen[owner]], owner[chosen[owner]]
    part = (hashes >> np.uint64(KEPT * 8)) % np.uint64(ranges)
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = np.diff(ordered) == 0
    shared = np.zeros(len(hashes), bool)
    shared[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    first_of = np.zeros(len(hashes), bool)
    first_of[order] = np.concatenate([[True], ~same])[: len(hashes)]
    by_part = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[by_part], np.arange(ranges + 1))
    sizes = np.diff(at)
    for p in range(ranges):
        rows = by_part[edges[p]: edges[p + 1]]
        if not len(rows):
            continue
        sets, start = np.unique(owner[rows], return_index=True)
        known = np.add.reduceat(shared[rows].astype(np.int32), start)
        single = rows[~shared[rows]]
        yield {
            "part": p,
            "sets": ids[sets].tobytes(),
            "sizes": sizes[sets].astype(np.int32).tobytes(),
            "known": known.astype(np.int32).tobytes(),
            "singles": (np.diff(np.append(start, len(rows))) - known).astype(np.int32).tobytes(),
            "hashes": _pack(hashes[single]),
            "common": _pack(hashes[rows[shared[rows] & first_of[rows]]]),
        }


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a packed column one after the other, without a Python object for each."""
    packed = column.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = packed.buffers()
    if data is None or not len(packed):
        return np.zeros(0, kind)
    at = np.frombuffer(offsets, np.int64)[packed.offset: packed.offset + len(packed) + 1]
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]].view(kind)


def count_shared(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sets with shared shingles in one hash range, their sizes and how many such shingles.

    Shingles are compared in ``PASSES`` parts of the range, so that only the packed
    ones and a part's working arrays are in memory at a time."""
    sets, sizes, singles = _joined(rows["sets"], np.uint64), _joined(rows["sizes"], np.int32), _joined(rows["singles"], np.int32)
    packed, common = (_joined(rows[n], np.uint8).reshape(-1, KEPT) for n in ("hashes", "common"))
    known = _joined(rows["known"], np.int32).copy()
    # Sets are compared by their place among the distinct ones; common shingles count as a set of their own.
    once, place = np.unique(sets, return_index=True, return_inverse=True)[1:]
    place = place.astype(np.int32)
    entry = np.repeat(np.arange(len(sets), dtype=np.int32), singles)
    part, part_of_common = packed[:, 0] % PASSES, common[:, 0] % PASSES
    met = np.zeros(len(packed), bool)
    for p in range(PASSES):
        mine, others = np.flatnonzero(part == p), common[part_of_common == p]
        hashes = _unpack(np.concatenate([packed[mine], others]))
        if not len(hashes):
            continue
        who = np.concatenate([place[entry[mine]], np.full(len(others), -1, np.int32)])
        order = np.argsort(hashes)
        ordered, who = hashes[order], who[order]
        start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        low, high = np.minimum.reduceat(who, start), np.maximum.reduceat(who, start)
        found = order[np.repeat((low != high) | (low < 0), np.diff(np.append(start, len(ordered))))]
        met[mine[found[found < len(mine)]]] = True
    known += np.bincount(entry[met], minlength=len(sets)).astype(np.int32)
    once = once[known[once] > 0]
    return sets[once], sizes[once], known[once]


def _survivors(docs: DataFrame, text: str, k: int, t: float) -> DataFrame:
    """Sets that share at least ``t`` of their shingles with other sets: ``set_id`` and ``size``."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ranges = 1 + total // RANGE_BYTES
    names = ["part", "sets", "sizes", "known", "singles", "hashes", "common"]

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int64()), *((n, pa.binary()) for n in names[1:])])
        for batch in T.slices(batches, "text"):
            yield pa.RecordBatch.from_pylist(list(index_rows(batch.column("text"), k, ranges)), schema)

    def counted(table: pa.Table) -> pa.Table:
        """One packed row for each share of the sets, not one for every set in every range."""
        found = count_shared(table)
        share = found[0] % np.uint64(ranges)
        order = np.argsort(share, kind="stable")
        shares, start = np.unique(share[order], return_index=True)
        packed = [[part.tobytes() for part in np.split(column[order], start[1:])] if len(start) else [] for column in found]
        return pa.table([pa.array(shares.view(np.int64)), *(pa.array(column, pa.binary()) for column in packed)],
                        ["share", "sets", "sizes", "shared"])

    def chosen(table: pa.Table) -> pa.Table:
        sets, sizes, shared = _joined(table["sets"], np.uint64), _joined(table["sizes"], np.int32), _joined(table["shared"], np.int32)
        ids, first, which = np.unique(sets, return_index=True, return_inverse=True)
        enough = np.bincount(which, shared, len(ids)) >= t * sizes[first]
        return pa.table({"set_id": ids[enough].view(np.int64), "size": sizes[first][enough].astype(np.int64)})

    index = docs.select(F.col(text).alias("text")).mapInArrow(
        indexed, "part long, " + ", ".join(f"{n} binary" for n in names[1:]))
    counts = index.groupBy("part").applyInArrow(counted, "share long, sets binary, sizes binary, shared binary")
    return counts.groupBy("share").applyInArrow(chosen, "set_id long, size long")


def _required(n: int, m: np.ndarray, t: float) -> np.ndarray:
    """Least overlap of sets of ``n`` and ``m`` shingles with similarity ``t``."""
    return t * (n + m) / (1 + t) - 1e-9


def link_group(sets: list[tuple[int, int, np.ndarray, np.ndarray]], t: float) -> list[tuple[int, int]]:
    """Links that connect all linked sets of some sets: a spanning forest, as pairs of set ids.

    Each set is its id, its size, its terms and their weights.  Comparing with a
    few leading sets joins most copies of one text; only sets outside the largest
    group so far then search all others, so no link is missed."""
    sizes = np.array([size for _, size, _, _ in sets])
    ends = np.cumsum([0, *(len(terms) for _, _, terms, _ in sets)])
    names, terms = np.unique(np.concatenate([s[2] for s in sets]), return_inverse=True)
    weights = np.concatenate([s[3] for s in sets]).astype(np.float64)
    lists = InvertedLists(terms, ends)
    group, links = np.arange(len(sets)), []

    def join(i: int, partners: np.ndarray) -> None:
        tops, first = np.unique(group[partners], return_index=True)
        for top, j in zip(tops.tolist(), partners[first].tolist()):
            if top != group[i]:
                links.append((sets[i][0], sets[j][0]))
                group[group == top] = group[i]

    i = -1
    for _ in range(LEADING):
        alone = np.flatnonzero(np.bincount(group, minlength=len(sets))[group] == 1)
        alone = alone[alone > i]
        if not len(alone):
            break
        i = int(alone[0])
        own = np.zeros(len(names))
        own[terms[ends[i]: ends[i + 1]]] = weights[ends[i]: ends[i + 1]]
        join(i, np.flatnonzero(np.add.reduceat(own[terms], ends[:-1]) >= _required(sizes[i], sizes, t)))

    for i in np.flatnonzero(group != np.bincount(group).argmax()).tolist():
        mine = slice(ends[i], ends[i + 1])
        join(i, _partners(i, sizes, terms[mine], weights[mine], lists, t, group != group[i]))
    return links


class InvertedLists:
    """The sets that have each term, in order, as one flat array; each set has its terms between two ``ends``."""

    def __init__(self, terms: np.ndarray, ends: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.n = len(ends) - 1
        self.sets = np.repeat(np.arange(self.n), np.diff(ends))[order]
        self.lengths = np.bincount(terms)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.entries = terms[order] * self.n + self.sets

    def merge(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weight of the given terms that each set has, by going through their lists."""
        n = self.lengths[terms]
        at = np.repeat(self.starts[terms] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.bincount(self.sets[at], np.repeat(weights, n), self.n)

    def probe(self, terms: np.ndarray, weights: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """Weight of the given terms that some sets have, by binary search; for many sets, going through the lists is faster."""
        if len(sets) > PROBED:
            return self.merge(terms, weights)[sets]
        wanted = terms[:, None] * self.n + sets
        at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        return weights @ (self.entries[at] == wanted)


def _partners(i: int, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, lists: InvertedLists, t: float,
              wanted: np.ndarray) -> np.ndarray:
    """The wanted sets that reach the required overlap with set ``i`` (DivideSkip)."""
    least = t * sizes[i] - 1e-9  # of any partner, whose size is at least t times this one's
    order = np.argsort(-lists.lengths[terms], kind="stable")
    order = order[lists.lengths[terms[order]] > 1]
    terms, weights = terms[order], weights[order]
    total = np.cumsum(weights)
    if not len(total) or total[-1] < least:
        return order[:0]
    # Long lists are set aside as long as a partner must still appear in a short one.
    n_long = int(np.searchsorted(total, least))
    aside = weights[:n_long].sum()
    overlap, need = lists.merge(terms[n_long:], weights[n_long:]), _required(sizes[i], sizes, t)
    found = np.flatnonzero(wanted & (overlap > 0) & (overlap + aside >= need))
    return found[overlap[found] + lists.probe(terms[:n_long], weights[:n_long], found) >= need[found]]


def meeting_terms(size: int, counts: np.ndarray, terms: np.ndarray, weights: np.ndarray, t: float) -> np.ndarray:
    """Places of the rarest terms, of which every partner of the set has at least one."""
    order = np.lexsort((terms, counts))
    before = np.cumsum(weights[order]) - weights[order]
    return order[before <= weights.sum() - t * size + 1e-9]


def _links(spark: SparkSession, sets: DataFrame, t: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all linked sets; ``sets`` has ``set_id``, ``size`` and ``hashes``."""
    entries = sets.select("set_id", "size", F.explode("hashes").alias("hash"))
    term = F.bit_xor(F.xxhash64("set_id"))
    terms = entries.groupBy("hash").agg(
        term.alias("term"), F.count("*").alias("sets"), F.min("set_id").alias("home")).where("sets > 1")
    # A home has no more terms than its own set, so they fit a window.
    terms = terms.withColumn("most", F.max("sets").over(Window.partitionBy("home")))
    vectors = (
        entries.join(terms, "hash").groupBy("set_id", "size", "term", "sets", "home", "most").agg(F.count("*").cast("int").alias("weight"))
        .groupBy("set_id", "size").agg(F.collect_list(F.struct("term", "sets", "weight", "home", "most")).alias("terms"))
    )
    kinds = "meet long, block int, other int, set_id long, size long, terms binary, weights binary"
    names = ["meet", "block", "other", "set_id", "size", "terms", "weights"]
    schema = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]

    def places(own: int, homes: np.ndarray, most: np.ndarray) -> set[tuple[int, int, int]]:
        found = set()
        for home, n in set(zip(homes.tolist(), most.tolist())):
            blocks = -(-n // BLOCK)
            found |= {(home, *sorted((own % blocks, other))) for other in range(blocks)}
        return found

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for batch in batches:
            lists = batch.column("terms")
            term, sets_of, weight, home, most = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(5))
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
            for i, (own, size) in enumerate(zip(batch.column("set_id").to_pylist(), batch.column("size").to_pylist())):
                mine = slice(ends[i], ends[i + 1])
                if weight[mine].sum() < t * size - 1e-9:
                    continue
                at = meeting_terms(size, sets_of[mine], term[mine], weight[mine], t)
                packed = (own, size, term[mine].tobytes(), weight[mine].tobytes())
                for place in places(own, home[mine][at], most[mine][at]):
                    out.append((*place, *packed))
                    held += len(packed[2]) + len(packed[3])
                    if held > CHUNK:
                        yield _rows(out, names, schema)
                        out, held = [], 0
        yield _rows(out, names, schema)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, group = None, []
        for batch in batches:
            found: list[tuple[int, int]] = []
            columns = [batch.column(n).to_pylist() for n in names]
            for meet, block, other, own, size, terms_of, weights in zip(*columns):
                if (meet, block, other) != place:
                    found += link_group(group, t) if len(group) > 1 else []
                    place, group = (meet, block, other), []
                group.append((own, size, np.frombuffer(terms_of, np.int64), np.frombuffer(weights, np.int32)))
            yield _rows(found, ["a", "b"], [pa.int64()] * 2)
        yield _rows(link_group(group, t) if len(group) > 1 else [], ["a", "b"], [pa.int64()] * 2)

    where = ["meet", "block", "other"]
    rows = vectors.mapInArrow(placed, kinds)
    return rows.repartition(*where).sortWithinPartitions(*where).mapInArrow(linked, "a long, b long").distinct()


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def near_copy_groups(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                     k: int = 5, t: float = 0.75) -> DataFrame:
    """Each document with its number of distinct shingles and the group it belongs to.

    Columns: ``key``, ``n_shingles`` and ``component_id``, the smallest key that can
    be reached by links, the document itself included.  Texts without words, NULL
    ones included, have no shingles and link with nothing; a text of fewer than
    ``k`` words has its whole word sequence as its one shingle.  Repeated rows stay
    repeated and belong together."""
    survivors = _written(spark, _survivors(docs, text, k, t), "shared-sets")
    shared = spark.sparkContext.broadcast(bit_map(survivors, "set_id"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.slices(batches, "text"):
            hashes, at = T.shingles_of(batch.column("text"), k)
            ids = set_ids(hashes, at)
            full = np.zeros(len(ids), bool)
            full[np.unique(ids, return_index=True)[1]] = True
            full &= may_hold(shared.value, ids) & (ids != 0)
            sizes = np.diff(at)
            kept = np.cumsum([0, *np.where(full, sizes, 0)])
            lists = pa.ListArray.from_arrays(
                pa.array(kept.astype(np.int32)), pa.array(hashes[np.repeat(full, sizes)].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes), pa.array(ids.view(np.int64)), lists],
                ["key", "n_shingles", "set_id", "hashes"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    table = _written(spark, rows.mapInArrow(
        measured, f"key {kind}, n_shingles long, set_id long, hashes array<long>"), "shingle-sets")
    full = table.where(F.size("hashes") > 0).select("set_id", "hashes").dropDuplicates(["set_id"])
    sets = _written(spark, full.join(survivors, "set_id"), "linkable-sets")
    links = _written(spark, _links(spark, sets, t), "set-links")

    group = components(spark, links).withColumnRenamed("node", "set_id")
    members = table.select("key", "n_shingles", "set_id").join(group, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = members.where("n_shingles > 0").groupBy("component").agg(F.min("key").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("key")).alias("component_id"))


def _written(spark: SparkSession, table: DataFrame, purpose: str) -> DataFrame:
    """The table, stored once in the shared work folder."""
    folder = work_folder(spark, purpose)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
