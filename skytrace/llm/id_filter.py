"""A filter of fixed size for ids, so that long texts needn't be shuffled to meet a few of them.

Each id sets one of a fixed number of bits. Rows whose bit is not set are
certainly not wanted; a few others pass by chance, more of them the more ids
there are, so a caller must be content with some rows too many.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def id_bit(id_column: Column) -> Column:
    """The bit of an id."""
    return F.pmod(F.xxhash64(id_column), F.lit(BITS))


def id_bits(ids: DataFrame, id_col: str = "doc_id") -> np.ndarray:
    """The bits of all ids as bytes, 8 MB at any number of ids."""
    place = id_bit(F.col(id_col)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        own = np.frombuffer(bytes(row["bits"]), np.uint8)
        out[(row["part"] - 1) * len(own) : row["part"] * len(own)] = own
    return out


def wanted(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit at each of `places` is set."""
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
