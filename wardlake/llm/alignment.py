"""Batched Smith-Waterman local alignment of word sequence pairs."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlake.llm.arrays import to_matrix

# Per-word match score, substitution penalty and insertion/deletion penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# Each cell packs its alignment's start column into these low bits and its score into the high bits.
_COLUMN_BITS = 32
_MAX_BATCH_CELLS = 1 << 15


class Alignments(NamedTuple):
    """The best score for each pair and the aligned word span in the passage (end exclusive)."""

    points: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(items: pa.Array, passages: pa.Array) -> Alignments:
    """Align each item with its passage. Both are lists of word hashes."""
    passage_lengths = passages.value_lengths().to_numpy()
    order = np.argsort(-passage_lengths, kind="stable")
    results = np.zeros((3, len(order)), np.int64)
    offset = 0
    while offset < len(order):
        batch = order[
            offset : offset
            + max(_MAX_BATCH_CELLS // (passage_lengths[order[offset]] + 1), 1)
        ]
        padded = to_matrix(items.take(batch), 0), to_matrix(passages.take(batch), 1)
        results[:, batch] = _align_padded(*padded)
        offset += len(batch)
    return Alignments(*results)


def _align_padded(items: np.ndarray, passages: np.ndarray) -> Alignments:
    """Fill the scoring matrices row by row, using a cumulative maximum for horizontal gaps."""
    score_scale = 1 << _COLUMN_BITS
    columns = np.arange(passages.shape[1] + 1)
    gap_penalties = columns * GAP * score_scale
    row = np.tile(columns, (len(passages), 1))
    best = row.copy()
    for words in items.T:
        match_scores = np.where(
            passages == words[:, None], MATCH * score_scale, -MISMATCH * score_scale
        )
        row[:, 1:] = np.maximum(
            row[:, :-1] + match_scores, row[:, 1:] - GAP * score_scale
        )
        row = (
            np.maximum.accumulate(np.maximum(row, columns) + gap_penalties, axis=1)
            - gap_penalties
        )
        np.maximum(best, row, out=best)
    end = (best >> _COLUMN_BITS).argmax(axis=1)
    return Alignments(*np.divmod(best[np.arange(len(best)), end], score_scale), end)
