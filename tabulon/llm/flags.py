"""Sets of hashes as bits in an array of fixed size, which tells whether a hash may be among them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes are told apart by so many of their highest bits, which makes 8 MB.
FLAG_BITS = 26
_ROW_BITS = 32768  # of each array that bitmap_construct_agg returns


def hash_flags(hashes: DataFrame) -> np.ndarray:
    """Flags for the 64-bit hashes in the first column. Spark sets the bits; the driver gets 8 MB at most."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - FLAG_BITS)
    rows = hashes.select(place.alias("place")).groupBy(F.floor(F.col("place") / _ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(F.col("place") % _ROW_BITS).alias("bits"))
    flags = np.zeros((1 << FLAG_BITS) // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = row["row"] * _ROW_BITS // 8
        flags[start:start + _ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return flags


def flagged(flags: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set. Those that are not marked surely aren't."""
    places = hashes >> np.uint64(64 - FLAG_BITS)
    return (flags[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
