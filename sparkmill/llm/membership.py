"""A filter of fixed size that tells which 64-bit keys can't be in a table.

One bit per hashed key, at most 4 MB whatever the table holds, so it may be
sent to every task.  It never misses a key; where it is full it merely stops
saving work.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25
_PAGE = 1 << 15  # bits in one bitmap of Spark's bitmap functions


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits set for the values of the first column (64-bit integers)."""
    bit = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - BITS)
    pages = (keys.select(F.floor(bit / _PAGE).alias("page"), (bit % _PAGE).alias("bit"))
             .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((1 << BITS) // 8, np.uint8)
    for page, own in pages:
        at = page * _PAGE // 8
        bits[at:at + len(own)] = np.frombuffer(own, np.uint8)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where a key is surely not in the table."""
    bit = (keys >> np.uint64(64 - BITS)).astype(np.int64)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def coarse(keys: np.ndarray) -> np.ndarray:
    """Keys without the bits that a filter ignores."""
    return keys >> np.uint64(64 - BITS) << np.uint64(64 - BITS)
