"""Filters of fixed size that tell which 64-bit hashes a table does not hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Places of a filter, as a power of two: 8 MB. The more hashes a table has, the more others pass as well.
FILTER_BITS = 26


def hash_filter(keys: DataFrame) -> np.ndarray:
    """Bits for all hashes in the column ``key``, put together by Spark in parts of 4096 bytes."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    parts = keys.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in parts.collect():
        bits[4096 * row["part"]:4096 * (row["part"] + 1)] = np.frombuffer(row["bits"], np.uint8)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter's table; always true for those that are."""
    places = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 != 0
