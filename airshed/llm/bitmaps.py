"""Bitmaps of hashed keys, sized from the data, that tasks use to skip work in vain.

A key that was put in is always found; others are found now and then, so the
exact step that follows decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29  # 128 KB to 64 MB


def bits_for(keys: int) -> int:
    """A power of two with about four bits or more for each key, within the bounds."""
    return min(max(1 << (4 * max(keys, 1) - 1).bit_length(), LEAST_BITS), MOST_BITS)


def bitmap(cells: DataFrame, bits: int) -> np.ndarray:
    """A bitmap with the bit of each row's ``cell`` (0 to bits - 1) set."""
    place = F.col("cell") + 1
    blocks = cells.groupBy((F.bitmap_bucket_number(place) - 1).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    return joined(blocks, bits)


def joined(blocks: DataFrame, bits: int) -> np.ndarray:
    """One bitmap from the ``bits`` of equally long blocks, numbered from 0; missing blocks are empty."""
    out = np.zeros(bits // 8, np.uint8)
    for block, found in blocks.toLocalIterator():
        start = block * len(found)
        out[start : start + len(found)] = np.frombuffer(found, np.uint8)[: len(out) - start]
    return out


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    cells = hashes & np.uint64(8 * len(bits) - 1)
    return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
