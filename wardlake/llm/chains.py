"""Batched Viterbi and forward-backward algorithms for sequence labelling.

Sequences are stored as a ragged array with one row of label scores per position. Both algorithms
are vectorised across sequences, so the number of NumPy calls scales with the longest sequence.
"""

from itertools import pairwise

import numpy as np

from wardlake.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges


def _order_by_time_step(
    offsets: np.ndarray,
) -> tuple[np.ndarray, slice, list[tuple[slice, slice]]]:
    """Sort positions by time step, then by descending sequence length.

    Returns the sort order, the slice for the first step, and a (previous, current) pair of slices
    for each later step, where previous selects the predecessors of the current positions.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.cumsum(np.bincount(lengths, minlength=2)[::-1])[::-1][1:]
    starts = offsets[np.argsort(-lengths, kind="stable")]
    steps = [
        slice(start, stop)
        for start, stop in pairwise(sizes_to_offsets(batch_sizes).tolist())
    ]
    step_pairs = [
        (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
        for prev_step, step in pairwise(steps)
    ]
    return (
        starts[concat_ranges(0, batch_sizes)] + sizes_to_row_indices(batch_sizes),
        steps[0],
        step_pairs,
    )


def viterbi(
    scores: np.ndarray,
    initial_scores: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each position's label on its sequence's best path. All scores are in log space."""
    order, first_step, step_pairs = _order_by_time_step(offsets)
    best_scores = scores[order]
    best_scores[first_step] += initial_scores
    for prev_step, step in step_pairs:
        best_scores[step] += (best_scores[prev_step, :, None] + transitions).max(axis=1)

    path = best_scores.argmax(axis=1)
    for prev_step, step in reversed(step_pairs):
        path[prev_step] = (best_scores[prev_step] + transitions.T[path[step]]).argmax(
            axis=1
        )
    labels = np.empty_like(path)
    labels[order] = path
    return labels


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute marginal label probabilities per position and expected transition counts.

    ``potentials`` and ``transitions`` are positive factors, not log scores. Rescaling at every
    step prevents underflow and overflow for sequences of any length.
    """
    order, first_step, step_pairs = _order_by_time_step(offsets)
    emissions = potentials.take(order, axis=0)
    ones = np.ones((len(transitions), 1), emissions.dtype)
    forward = np.empty_like(emissions)
    forward[first_step] = emissions[first_step] / (emissions[first_step] @ ones)
    for prev_step, step in step_pairs:
        forward_message = forward[prev_step] @ transitions
        emissions[step] /= (forward_message * emissions[step]) @ ones
        forward[step] = forward_message * emissions[step]

    backward = np.ones_like(emissions)
    pairwise_sums = np.zeros_like(transitions)
    for prev_step, step in reversed(step_pairs):
        backward_message = emissions[step] * backward[step]
        backward[prev_step] = backward_message @ transitions.T
        pairwise_sums += forward[prev_step].T @ backward_message
    marginals = np.empty_like(emissions)
    marginals[order] = forward * backward
    return marginals, pairwise_sums * transitions
