"""Test Viterbi and forward-backward against brute-force path enumeration."""

from itertools import pairwise, product

import numpy as np
import pytest

from wardlake.llm.arrays import sizes_to_offsets
from wardlake.llm.chains import forward_backward, viterbi

OFFSETS = sizes_to_offsets(np.array([3, 0, 5, 1, 5, 2]))
SCORES, MOVES = np.split(
    np.random.default_rng(1).normal(size=(OFFSETS[-1] + 3, 3)), [-3]
)


def path_scores(start, end):
    return {
        path: SCORES[range(start, end), path].sum()
        + sum(MOVES[transition] for transition in pairwise(path))
        for path in product(range(3), repeat=end - start)
        if path
    }


def test_viterbi_finds_best_path_for_each_sequence():
    initial_scores = np.array([0.0, -np.inf, 1.0])
    expected = []
    for start, end in pairwise(OFFSETS):
        scores = path_scores(start, end)
        expected += max(
            scores, key=lambda path: scores[path] + initial_scores[path[0]], default=()
        )
    assert viterbi(SCORES, initial_scores, MOVES, OFFSETS).tolist() == expected


def test_forward_backward_sums_over_all_paths():
    marginals = np.zeros_like(SCORES)
    transition_counts = np.zeros_like(MOVES)
    for start, end in pairwise(OFFSETS):
        scores = path_scores(start, end)
        for path, score in scores.items():
            probability = np.exp(score) / np.exp(list(scores.values())).sum()
            marginals[range(start, end), path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(np.exp(SCORES), np.exp(MOVES), OFFSETS)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )
