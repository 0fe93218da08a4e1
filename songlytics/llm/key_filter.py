"""A bitmap of fixed size that tells tasks which hashed keys may matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_BITS_PER_ROW = 32768  # of Spark's bitmap aggregate


class KeyFilter:
    """Says of 64-bit keys whether they may be among those it was made from.

    It never misses one and takes ``BITS`` bits however many keys there are;
    the more keys, the more others it lets through.
    """

    def __init__(self, keys: DataFrame, column: str) -> None:
        slot = F.pmod(F.col(column), F.lit(BITS)) + 1
        rows = (keys.groupBy(F.bitmap_bucket_number(slot).alias("row"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
        self.bits = np.zeros((BITS // _BITS_PER_ROW, _BITS_PER_ROW // 8), np.uint8)
        for row, bits in rows:
            self.bits[row - 1] = np.frombuffer(bits, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slots = keys & np.uint64(BITS - 1)
        return (self.bits.reshape(-1)[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
