"""A bit map of fixed size that tells which 64-bit keys may be in a set.

Its size never depends on the data, so it can be sent to every executor; keys
that are not in the set may pass, none that is gets lost.  An exact join follows
wherever the map is used."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the number of bits; 2 MB in all.
BITS = 24


def bit_map(keys: DataFrame, key: str) -> np.ndarray:
    """The map of all values of a ``long`` column, put together by Spark."""
    slot = F.col(key).bitwiseAND(F.lit((1 << BITS) - 1))
    words = (
        keys.select(F.shiftright(slot, 6).cast("int").alias("word"),
                    F.expr(f"shiftleft(1L, cast(`{key}` & 63 AS int))").alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set."""
    slot = keys & np.uint64((1 << BITS) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
