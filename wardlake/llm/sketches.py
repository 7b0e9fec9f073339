"""Per-text shingles, MinHash signatures and LSH bands for near-duplicate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count
from xxhash import xxh3_64_intdigest

from wardlake.llm.arrays import (
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    row_sums,
    run_offsets,
    to_lists,
    to_structs,
)
from wardlake.llm.darts import signatures, unit_strips
from wardlake.llm.tasks import map_texts
from wardlake.llm.words import TokenizedTexts

SIGNATURE_SIZE = 192

# Probability that LSH misses a pair exactly at the threshold. It drops sharply as similarity rises.
FALSE_NEGATIVE_RATE = 1e-6

# Size of the bitmap sketch. Each bit holds the parity of the number of shingles that hash to it.
_SKETCH_BITS = 1024


@dataclass(frozen=True)
class Similarity:
    """Weighted Jaccard similarity of word shingles, using occurrence counts as weights.

    A text shorter than ``shingle_words`` is treated as a single shingle. A text with no words
    matches only identical texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0.1 <= self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be from 0.1 to 1, and a shingle at least a word"
            )

    @property
    def band_width(self) -> int:
        """The largest number of hash values per band that satisfies ``FALSE_NEGATIVE_RATE``."""
        return max(
            width
            for width in range(1, SIGNATURE_SIZE + 1)
            if (1 - self.threshold**width) ** (SIGNATURE_SIZE // width)
            <= FALSE_NEGATIVE_RATE
        )

    def shingles(self, text: str) -> Column:
        """Return an array with a distinct hash for each occurrence of each shingle."""
        return map_texts(self._shingle_lists, "array<long>", text)

    def signature(self, text: str) -> Column:
        """Return a struct of the text's ``fingerprint``, ``weight``, ``buckets`` and ``sketch``."""
        schema = (
            "fingerprint binary, weight long, buckets array<long>, sketch array<long>"
        )
        return map_texts(self._sign, schema, text)

    def is_reached(
        self, overlap: Column, weight: Column, other_weight: Column
    ) -> Column:
        """Return whether two texts with these weights and ``overlap`` meet the threshold."""
        return overlap / (weight + other_weight - overlap) >= self.threshold

    def may_be_reached(self, left: Column, right: Column) -> Column:
        """Return whether two texts could be similar, given structs of ``weight`` and ``sketch``.

        Each differing sketch bit implies a shingle found in only one of the texts, so this filter
        has no false negatives (Sandes et al., "Bitmap Filter", 2020).
        """
        hamming_distance = sum(
            bit_count(left["sketch"][i].bitwiseXOR(right["sketch"][i]))
            for i in range(_SKETCH_BITS // 64)
        )
        max_overlap = (left["weight"] + right["weight"] - hamming_distance) / 2
        return self.is_reached(max_overlap, left["weight"], right["weight"])

    def _strips(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        word_counts = np.diff(words.offsets)
        weights = np.maximum(word_counts - self.shingle_words + 1, 1)
        offsets = sizes_to_offsets(weights)
        shingles = np.empty(offsets[-1], np.uint64)
        has_full_shingle = word_counts >= self.shingle_words
        shingles[np.repeat(has_full_shingle, weights)] = words.ngrams(
            self.shingle_words
        )[0]
        for row in np.flatnonzero(~has_full_shingle):
            hash_bytes = words.hashes[
                words.offsets[row] : words.offsets[row + 1]
            ].tobytes()
            shingles[offsets[row]] = xxh3_64_intdigest(hash_bytes or texts[row].as_py())
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        runs = run_offsets(sizes_to_row_indices(weights), shingles)
        return unit_strips(shingles[runs[:-1]], np.diff(runs)), offsets

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = self._strips(texts)
        return to_lists(hashes.view(np.int64), offsets)

    def _sign(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = self._strips(texts)
        digests = np.column_stack(
            [row_sums(values, offsets) for values in (hashes, mix64(hashes))]
        )
        minhashes = signatures(hashes, offsets, SIGNATURE_SIZE)
        width = self.band_width
        bands = minhashes[:, : SIGNATURE_SIZE // width * width].reshape(
            len(minhashes), -1, width
        )
        bit_indices = (
            sizes_to_row_indices(np.diff(offsets)) * _SKETCH_BITS
            + hashes.view(np.int64) % _SKETCH_BITS
        )
        parities = np.bincount(bit_indices, minlength=len(texts) * _SKETCH_BITS) & 1
        return to_structs(
            fingerprint=pa.array([digest.tobytes() for digest in digests], pa.binary()),
            weight=np.diff(offsets),
            buckets=_rows_as_lists(bands.sum(axis=2)),
            sketch=_rows_as_lists(np.packbits(parities).reshape(len(texts), -1)),
        )


def _rows_as_lists(matrix: np.ndarray) -> pa.Array:
    longs = matrix.view(np.int64)
    return to_lists(longs.ravel(), np.arange(len(longs) + 1) * longs.shape[1])
