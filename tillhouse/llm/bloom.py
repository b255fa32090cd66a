"""A Bloom filter over 64-bit hashes, built with Spark and queried with NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 32 MiB. Beyond that, more keys only raise the false positive rate.
MAX_BLOCKS = 1 << 22
KEYS_PER_BLOCK = 6
# A key's low bits select a 64-bit block. The six bits at each of these offsets select a bit within it.
_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "BloomFilter":
        """Build a filter from the `key` column of a materialised DataFrame."""
        blocks = np.zeros(
            min(1 << (df.count() // KEYS_PER_BLOCK).bit_length(), MAX_BLOCKS), np.int64
        )
        block_index = (
            F.col("key").bitwiseAND(len(blocks) - 1).cast("int").alias("block")
        )
        bitmask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                for shift in _SHIFTS
            )
        )
        populated_blocks = (
            df.groupBy(block_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
        )
        blocks[populated_blocks["block"].to_numpy()] = populated_blocks[
            "bits"
        ].to_numpy()
        return cls(blocks)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        bitmasks = np.bitwise_or.reduce(
            [1 << (keys >> shift & 63) for shift in _SHIFTS]
        )
        return self.blocks[keys & (len(self.blocks) - 1)] & bitmasks == bitmasks
