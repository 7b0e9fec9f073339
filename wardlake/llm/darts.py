"""Weighted MinHash signatures using DartMinHash.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has a
(weight, rank) plane with points, called darts, drawn from a hash-seeded Poisson process. A dart
hits a set if it falls within the element's weight in that set. Each dart maps to one signature
coordinate, which keeps its minimum-rank hit. The probability that two sets collide in a coordinate
equals their weighted Jaccard similarity.

Only low-rank darts can be the minimum, so the cost scales with the sum of the set and signature
sizes rather than their product. The plane is divided into unit cells, which suits integer weights.
"""

import math

import numpy as np

from wardlake.llm.arrays import concat_ranges, rehash

_NO_HIT = np.iinfo(np.uint64).max
_FRACTION_BITS = np.uint64(40)

# Poisson(1) CDF scaled to uint64. A cell's dart count is the number of bounds its hash exceeds.
_POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)


def unit_strips(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expand each element into one strip hash per unit of weight.

    The number of strips two sets share equals the sum of their element-wise minimum weights.
    """
    return rehash(np.repeat(elements, weights), concat_ranges(0, weights))


def signatures(strips: np.ndarray, offsets: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute ``num_hashes`` hashes per set in a ragged array of strips. Sets must be non-empty."""
    weights = np.diff(offsets)
    min_ranks = np.full((len(weights), num_hashes), _NO_HIT)
    # Approximate number of cells per strip needed to hit every signature coordinate.
    cells_per_strip = -(-round(num_hashes * (math.log(num_hashes) + 0.5)) // weights)
    pending, iteration = np.arange(len(weights)), 0
    while len(pending):
        set_indices = np.repeat(pending, weights[pending])
        cell_counts = cells_per_strip[set_indices]
        levels = concat_ranges(iteration * cell_counts, cell_counts)
        pending_strips = strips[concat_ranges(offsets[pending], weights[pending])]
        cell_hashes = rehash(np.repeat(pending_strips, cell_counts), levels)
        _throw_darts(
            cell_hashes,
            levels.astype(np.uint64),
            np.repeat(set_indices, cell_counts),
            min_ranks,
        )
        pending = pending[(min_ranks[pending] == _NO_HIT).any(axis=1)]
        iteration += 1
    return rehash(min_ranks, np.arange(num_hashes))


def _throw_darts(
    cell_hashes: np.ndarray,
    levels: np.ndarray,
    set_indices: np.ndarray,
    min_ranks: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place with each cell's darts. A rank also identifies its dart."""
    num_hashes = min_ranks.shape[1]
    for dart_index, bound in enumerate(_POISSON_BOUNDS):
        active = np.flatnonzero(cell_hashes > bound)
        cell_hashes = cell_hashes[active]
        levels = levels[active]
        set_indices = set_indices[active]
        darts = rehash(cell_hashes, dart_index)
        ranks = levels << _FRACTION_BITS | darts >> (np.uint64(64) - _FRACTION_BITS)
        coordinates = (darts & np.uint64(0xFFFFFF)).view(np.int64) * num_hashes >> 24
        np.minimum.at(min_ranks.ravel(), set_indices * num_hashes + coordinates, ranks)
