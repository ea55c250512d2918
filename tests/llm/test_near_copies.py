from __future__ import annotations

import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa

from quayside.llm import near_copies, text
from tests.conftest import data_dir
from tests.llm.helpers import ODD, changed, documents, prose, shingles, words


def groups_by_comparing_all(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Shingle count and smallest reachable id of each text, by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders: dict = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for h in holders.values() for a in h for b in h if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(sets[i]), top(i)) for i in texts}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_groups_equal_those_found_by_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts: list[str | None] = list(ODD) + ["One  two", "one two\n"]
    for _ in range(12):
        base = prose(rng, rng.randint(20, 300))
        texts += [base] + [changed(rng, base, s) for s in (0.0, 0.01, 0.03, 0.05, 0.06, 0.1)]
    shared = prose(rng, 60)
    texts += [prose(rng, rng.randint(5, 80)) + " " + shared for _ in range(40)]
    rng.shuffle(texts)
    got = near_copies.near_copy_groups(spark, documents(spark, texts))
    assert result(got) == groups_by_comparing_all(dict(enumerate(texts)))


def test_groups_of_the_test_tables(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert result(near_copies.near_copy_groups(spark, docs)) == groups_by_comparing_all(texts)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_copies.near_copy_groups(spark, docs).collect()
    assert sorted((r["doc_id"] or -1, r["n_shingles"], r["component_id"]) for r in got if r["n_shingles"]) == [
        (-1, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert len(got) == 5
    assert near_copies.near_copy_groups(spark, docs.limit(0)).count() == 0


def test_long_lists_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    rng = random.Random(8)
    base = prose(rng, 100)
    texts = [changed(rng, base, 0.02) for _ in range(25)]
    assert result(near_copies.near_copy_groups(spark, documents(spark, texts))) == groups_by_comparing_all(dict(enumerate(texts)))


def test_a_large_group_of_changed_copies_is_searched_in_little_time():
    rng = random.Random(9)
    base = prose(rng, 400)
    texts = [changed(rng, base, rng.choice((0.01, 0.02, 0.03, 0.05, 0.07))) for _ in range(700)]
    hashes, at = text.shingles_of(pa.array(texts), 5)
    parts = np.split(hashes.view(np.int64), at[1:-1])
    sets = [(i, len(x), x, np.ones(len(x), np.int32)) for i, x in enumerate(parts)]
    started = time.process_time()
    links = near_copies.link_group(sets, 0.75)
    assert time.process_time() - started < 8
    overlap = lambda a, b: len(np.intersect1d(parts[a], parts[b], assume_unique=True))
    assert all(7 * overlap(a, b) >= 3 * (len(parts[a]) + len(parts[b])) for a, b in links)
    assert len(links) > 200 and len({frozenset(x) for x in links}) == len(links)


def test_shared_shingles_are_counted_in_little_more_memory_than_they_take():
    rng = np.random.default_rng(4)
    n, per_set = 4_000, 250
    hashes = rng.integers(0, 256, (n * per_set, near_copies.KEPT), np.uint8)
    hashes[-3 * per_set: -2 * per_set] = hashes[:per_set]  # one set has all shingles of the first
    hashes[-1] = hashes[per_set]  # the last set has one of the second
    sizes = np.full(n, per_set, np.int32)
    columns = {"sets": np.arange(1, n + 1, dtype=np.uint64), "sizes": sizes, "known": np.zeros(n, np.int32),
               "singles": sizes, "hashes": hashes, "common": hashes[2 * per_set: 2 * per_set + 2]}
    rows = pa.table({name: pa.array([x.tobytes()], pa.binary()) for name, x in columns.items()})
    tracemalloc.start()
    sets, _, shared = near_copies.count_shared(rows)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dict(zip(sets.tolist(), shared.tolist())) == {1: per_set, 2: 1, 3: 2, n - 2: per_set, n: 1}
    assert most < 4 * hashes.nbytes


def test_words_and_shingles_match_plain_python():
    rng = random.Random(5)
    texts = ODD + [prose(rng, n) for n in (1, 4, 5, 6, 50)]
    hashes, at = text.shingles_of(pa.array(texts), 5)
    assert np.diff(at).tolist() == [len(shingles(t)) for t in texts]
    found, at = text.words_of(pa.array(texts, pa.string()).slice(3))
    names = dict(zip([w for t in texts[3:] for w in words(t)], found.tolist()))
    assert len(found) == sum(len(words(t)) for t in texts[3:]) and len(set(names.values())) == len(names)
