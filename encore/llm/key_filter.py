"""A filter of fixed size that tells which 64-bit keys may be in a set, for use inside tasks."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter; they set its size (2 ** 26 bits are 8 MB), whatever the number of keys.
FILTER_BITS = 1 << 26
#: Bits in each of the pieces that Spark's bitmap functions build.
PIECE_BITS = 8 * 4096


class KeyFilter:
    """May hold keys that were never added, never lacks one that was: it spares work, not rows."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, keys: DataFrame, column: str, size: int = FILTER_BITS) -> "KeyFilter":
        """The filter of a long column; NULLs are left out. Tasks set the bits, the driver joins the pieces."""
        spot = F.pmod(F.col(column), F.lit(size)) + 1
        pieces = (keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(spot).alias("piece"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")))
        bits = np.zeros(size // 8, dtype=np.uint8)
        for row in pieces.toLocalIterator():
            start = (row.piece - 1) * PIECE_BITS // 8
            bits[start:start + PIECE_BITS // 8] = np.frombuffer(row.bits, dtype=np.uint8)
        return cls(bits)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of the 64-bit keys may be in the set."""
        spot = keys.view(np.uint64) & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[(spot >> np.uint64(3)).view(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1
