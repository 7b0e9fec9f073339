"""Sequence packing into fixed-capacity windows using multiway differencing.

See Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982).
"""

import heapq
from bisect import insort
from typing import NamedTuple

import numpy as np

from wardlake.llm.arrays import sizes_to_row_indices, concat_ranges, run_offsets


class Chunks(NamedTuple):
    """Document chunks, sorted by their assigned window."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    window: np.ndarray


def partition_balanced(sizes: np.ndarray, num_subsets: int) -> np.ndarray:
    """Split items into at most ``num_subsets`` subsets of similar sum and return each item's subset.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the smallest subset of one with the largest of the other, until one partition remains.
    A partition stores its non-empty subsets sorted by load, each identified by a representative item.
    """
    parents = list(range(len(sizes)))
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        shorter_partition, subsets = sorted((first, second), key=len)
        # The largest subsets pair with the other partition's empty ones, so only the smallest merge.
        to_merge = subsets[
            : max(len(subsets) + len(shorter_partition) - num_subsets, 0)
        ]
        del subsets[: len(to_merge)]
        for load, item in shorter_partition:
            if to_merge:
                other_load, other_item = to_merge.pop()
                parents[other_item] = item
                load += other_load
            insort(subsets, (load, item))
        min_load = subsets[0][0] if len(subsets) == num_subsets else 0
        heapq.heappush(heap, (min_load - subsets[-1][0], partition_id, subsets))

    roots = np.array(parents, int)
    while (roots != roots[roots]).any():
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]


def pack_windows(lengths: np.ndarray, capacity: int) -> Chunks:
    """Split documents of the given ``lengths`` into chunks and pack them into windows of ``capacity``.

    Long documents fill whole windows, and the remainders are balanced across the fewest windows
    that could hold them. If any window overflows, one window is added and the excess is split into
    a separate chunk. These small chunks help the next pass balance the windows, so padding stays
    low even when every document is just over half a window long.
    """
    full_window_counts, remainders = np.divmod(lengths, capacity)
    document = np.flatnonzero(remainders)
    start = (full_window_counts * capacity)[document]
    length = remainders[document]
    num_windows = -(-int(length.sum()) // capacity)
    while True:
        window = partition_balanced(length, num_windows)
        order = np.lexsort((length, window))
        document, start, length, window = np.array([document, start, length, window])[
            :, order
        ]
        longest_indices = run_offsets(window)[1:] - 1
        excess = np.bincount(window, length).astype(int) - capacity
        if (excess <= 0).all():
            break
        num_windows += 1
        excess = np.minimum(excess, length[longest_indices] - 1)
        split_indices = longest_indices[excess > 0]
        excess = excess[excess > 0]
        length[split_indices] -= excess
        document = np.append(document, document[split_indices])
        start = np.append(start, start[split_indices] + length[split_indices])
        length = np.append(length, excess)

    full_windows = np.arange(full_window_counts.sum())
    return Chunks(
        np.append(sizes_to_row_indices(full_window_counts), document),
        np.append(concat_ranges(0, full_window_counts) * capacity, start),
        np.append(np.full(len(full_windows), capacity), length),
        np.append(full_windows, window + len(full_windows)),
    )
