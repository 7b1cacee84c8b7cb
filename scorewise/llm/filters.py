"""A hash filter of fixed size that tasks use to skip values no other side can match.

The filter has one bit per slot, whatever the number of values, so it can be
broadcast at any scale. It never misses a value that was put in. The fuller it
gets, the more other values pass, so callers check what passes exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB.
SLOTS = 1 << 27
_BLOCK = 8 * 4096


def build_filter(values: DataFrame, column: str) -> np.ndarray:
    """The filter's bytes for a long column: at most SLOTS / 8 bytes reach the driver."""
    slot = F.expr(f"(`{column}` & {SLOTS - 1}) + 1")
    blocks = values.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    filled = np.zeros(SLOTS // 8, np.uint8)
    for block, bits in blocks.collect():
        if block is not None:
            filled[(block - 1) * _BLOCK // 8 : block * _BLOCK // 8] = np.frombuffer(bits, np.uint8)
    return filled


def may_contain(filled: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit value, false only if it was never put in."""
    slots = values & np.uint64(SLOTS - 1)
    return (filled[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0
