"""A size-bounded Bloom filter, built with Spark and probed with NumPy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, explode, expr, shiftright

# Cap the filter at 32 MB. The false positive rate rises beyond roughly ten million keys.
MAX_BITS = 1 << 28
_BITS_PER_KEY = 128

# Keys are already hashes, so each probe uses a different bit range of the key.
_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """Membership test for 64-bit hashes, with possible false positives but no false negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of hashes. Scans ``keys_df`` twice."""
        num_bits = min(
            1 << max(keys_df.count() * _BITS_PER_KEY, 64).bit_length(), MAX_BITS
        )
        probes = [
            shiftright(keys_df.columns[0], shift).bitwiseAND(num_bits - 1)
            for shift in _SHIFTS
        ]
        nonzero_cells = (
            keys_df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("content"))
            .toArrow()
        )
        cells = np.zeros(num_bits // 64, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["content"].to_numpy()
        return cls(cells)

    def possible(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed ``hashes`` that may be in the filter."""
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit = (hashes >> shift) & (64 * len(self.cells) - 1)
            hits = np.flatnonzero((self.cells.take(bit >> 6) >> (bit & 63)) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices
