"""Sets of 64-bit hashes in a bit map of fixed size, small enough for every task.

A member's bit is always set. Other hashes that fall on a set bit look like
members, so such a map may only save work: what it lets through must still be
counted or compared exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in one of the pieces from which Spark's bitmap functions build a map.
_PIECE_BITS = 32_768


def slot_map(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """The map of 2 ** ``bits`` slots, packed 8 to a byte; the pieces are built on the cluster."""
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    pieces = hashes.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    packed = np.zeros((max(1, (1 << bits) // _PIECE_BITS), _PIECE_BITS // 8), dtype=np.uint8)
    for piece, own in pieces.collect():
        packed[piece - 1] = np.frombuffer(own, dtype=np.uint8)
    return packed.ravel()


def in_slots(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the slot of each hash is set."""
    slot = hashes.astype(np.uint64) & np.uint64(len(packed) * 8 - 1)
    return (packed[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
