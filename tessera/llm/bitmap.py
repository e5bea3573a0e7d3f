"""A bitmap of hashed keys: a small, fixed-size test that spares most rows a shuffle.

A bitmap never misses a key that was entered; it lets some others pass, which later exact steps remove. Its size
is fixed, so it may be broadcast whatever the data's size; a full one merely stops sparing work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build(keys: DataFrame, bits: int = 26) -> np.ndarray:
    """The bitmap of a column ``key`` of well-mixed 64-bit hashes. Only its own words reach the driver."""
    place = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    words = (keys.select(F.shiftright(place, 6).cast("int").alias("slot"),
                         F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
             .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words["slot"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may have been entered."""
    at = keys & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
