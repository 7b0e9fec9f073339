"""Vectorized tokenization and hashing of text batches, without creating a Python string per word.

A word is a sequence of letters, combining marks and digits, compared in lowercase. East Asian
scripts do not separate words with spaces, so each of their letters is treated as one word.
"""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    sizes_to_row_indices,
    concat_ranges,
    rehash,
)

_LETTER, _JOINS = 1, 2


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build flag and lowercase lookup tables by code point. Non-word characters have no flags."""
    flags = np.zeros(sys.maxunicode + 1, np.uint8)
    lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(flags))))
    ):
        if category[0] == "L":
            is_wide = unicodedata.east_asian_width(chr(code_point)) == "W"
            flags[code_point] = _LETTER if is_wide else _LETTER | _JOINS
            lower[code_point] = ord(chr(code_point).lower()[0])
        elif category[0] in "MN":
            flags[code_point] = _JOINS
    return flags, lower


class TokenizedTexts:
    """Word boundaries and hashes for ``texts``, which must not contain nulls.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, each preceded by a
    newline. The words of text i have indices in ``[offsets[i], offsets[i + 1])``.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        flag_table, lower_table = _build_character_tables()
        self._points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        self._flags = flag_table.take(self._points)
        self._text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in strings], int)) + 1
        )

        prev_flags = self._flags[:-1]
        next_flags = self._flags[1:]
        is_boundary = (prev_flags & next_flags & _JOINS) == 0
        self.starts = np.flatnonzero(is_boundary & (next_flags != 0)) + 1
        self.ends = np.flatnonzero(is_boundary & (prev_flags != 0)) + 1
        self.offsets = np.searchsorted(self.starts, self._text_starts)

        # Prefix sums of a polynomial rolling hash give the hash of any substring in O(1).
        self._powers = np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(self._points)))
        self._sums = np.cumsum(self._powers * lower_table.take(self._points))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return self._hash(self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return sizes_to_row_indices(np.diff(self.offsets))

    def have_letters(self) -> np.ndarray:
        """Return a boolean mask of the words that contain at least one letter."""
        return (np.bitwise_or.reduceat(self._flags, self.starts) & _LETTER) != 0

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return text-relative start and end offsets of the word ranges ``first`` to ``last``."""
        text_starts = self._text_starts[self.owners[first]]
        return self.starts[first] - text_starts, self.ends[last] - text_starts

    def segments(self, separators: str) -> np.ndarray:
        """Return each word's segment ID, which increases after every newline or separator."""
        is_break = np.isin(
            self._points, [ord(char) for char in f"\n{separators}"], kind="sort"
        )
        following_word = np.searchsorted(self.starts, np.flatnonzero(is_break))
        return np.cumsum(np.bincount(following_word, minlength=len(self) + 1))[:-1]

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram of ``size`` words within a text."""
        count = max(len(self) - size + 1, 0)
        combined = self.hashes[:count].copy()
        for offset in range(1, size):
            combined *= GOLDEN_GAMMA
            combined += self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return mix64(combined[start_indices]), start_indices

    def affixes(self, indices: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
        """Hash the prefixes and suffixes of the given ``sizes``, with one row per selected word."""
        starts = self.starts[indices, None]
        ends = self.ends[indices, None]
        sizes = np.array(sizes)
        prefixes = self._hash(starts, np.minimum(starts + sizes, ends))
        suffixes = self._hash(np.maximum(ends - sizes, starts), ends)
        return np.hstack([rehash(prefixes, 2 * sizes), rehash(suffixes, 2 * sizes + 1)])

    def character_ngrams(
        self, indices: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the character n-gram hashes of the selected words and their per-word offsets."""
        counts = np.maximum(self.ends[indices] - self.starts[indices] - size + 1, 0)
        starts = concat_ranges(self.starts[indices], counts)
        return rehash(self._hash(starts, starts + size), 0), sizes_to_offsets(counts)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = len(self._points)
        inverse_power = np.uint64(pow(int(GOLDEN_GAMMA), -length, 1 << 64))
        shifted = (self._sums[ends - 1] - self._sums[starts - 1]) * self._powers[
            length - starts
        ]
        return mix64(shifted * inverse_power)
