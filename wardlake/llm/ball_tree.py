"""Exact maximum inner-product search within a shard, using branch and bound on a ball tree.

See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (KDD 2012). For a query q,
``q . centre + |q| * radius`` is an upper bound on the score of any vector in a ball.
"""

from dataclasses import dataclass

import numpy as np

from wardlake.llm.arrays import sizes_to_offsets

LEAF_ROWS = 256

# Pad radii by this fraction of (radius + |centre|) so that rounding error never prunes a tie.
_SLACK = 1e-9
_NO_ID = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min + 1


@dataclass(frozen=True)
class Ball:
    """A ball tree node covering the given ``rows`` of the shard."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple["Ball", ...]

    @classmethod
    def around(cls, vectors: np.ndarray, rows: np.ndarray) -> "Ball":
        """Build a tree over ``rows`` by median splits along the axis between two distant pivots."""
        points = vectors[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _SLACK * (distances.max() + np.linalg.norm(centre))
        if len(rows) <= LEAF_ROWS:
            return cls(centre, radius, rows, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        return cls(
            centre, radius, rows, tuple(cls.around(vectors, half) for half in halves)
        )


class ShardSearch:
    """Top-``k`` search over a shard for a batch of queries. All vectors must be integer-valued.

    ``min_scores`` gives each query a threshold that k vectors elsewhere are known to reach.
    Anything below it is pruned. Vectors with the query's own id are excluded, and ties are broken
    by the smaller id.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._ids = ids
        self._query_ids = query_ids
        self._floors = min_scores.copy()
        self._vectors = vectors.astype(float)
        self._queries = queries.astype(float)
        self._norms = np.linalg.norm(self._queries, axis=1)
        score_bound = self._norms.max() * np.linalg.norm(self._vectors, axis=1).max()
        if score_bound >= 2.0**63:
            raise OverflowError(
                "inner products of these vectors may not fit into 64 bits"
            )
        # Matrix multiplication is much faster on doubles, which are exact up to 2 ** 53.
        self._factors = (
            (self._queries, self._vectors)
            if score_bound < 2.0**52
            else (queries, vectors)
        )
        self._best_scores = np.full((len(queries), k), NO_SCORE)
        self._best_ids = np.full((len(queries), k), _NO_ID)
        self.products_computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, vector id and score of each result."""
        root = Ball.around(self._vectors, np.argsort(self._ids))
        query_indices = np.arange(len(self._queries))
        self._visit(root, query_indices, self._bounds(root, query_indices))
        found = np.nonzero(self._best_scores != NO_SCORE)
        return (
            self._query_ids[found[0]],
            self._best_ids[found],
            self._best_scores[found],
        )

    def _bounds(self, ball: Ball, query_indices: np.ndarray) -> np.ndarray:
        return (
            self._queries[query_indices] @ ball.centre
            + self._norms[query_indices] * ball.radius
        )

    def _visit(self, ball: Ball, query_indices: np.ndarray, bounds: np.ndarray) -> None:
        """Search a subtree. Each query visits its higher-bound child first to improve pruning."""
        query_indices = query_indices[bounds >= self._floors[query_indices]]
        if not len(query_indices):
            return
        if not ball.children:
            self._score(ball.rows, query_indices)
            return
        left, right = ball.children
        left_bounds = self._bounds(left, query_indices)
        right_bounds = self._bounds(right, query_indices)
        left_first = left_bounds >= right_bounds
        self._visit(left, query_indices[left_first], left_bounds[left_first])
        self._visit(right, query_indices, right_bounds)
        self._visit(left, query_indices[~left_first], left_bounds[~left_first])

    def _score(self, rows: np.ndarray, query_indices: np.ndarray) -> None:
        queries, vectors = self._factors
        products = (queries[query_indices] @ vectors[rows].T).astype(np.int64)
        self.products_computed += products.size
        query, row = np.nonzero(products >= self._floors[query_indices, None])
        scores = products[query, row]
        ids = self._ids[rows[row]]
        query = query_indices[query]
        outranks_kth = (scores > self._best_scores[query, -1]) | (
            ids < self._best_ids[query, -1]
        )
        is_candidate = outranks_kth & (ids != self._query_ids[query])
        self._merge(query[is_candidate], scores[is_candidate], ids[is_candidate])

    def _merge(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated_queries, counts = np.unique(query_indices, return_counts=True)
        k = self._best_scores.shape[1]
        scores = np.append(scores, self._best_scores[updated_queries])
        ids = np.append(ids, self._best_ids[updated_queries])
        order = np.lexsort(
            (ids, -scores, np.append(query_indices, np.repeat(updated_queries, k)))
        )
        top_k = order[sizes_to_offsets(counts + k)[:-1, None] + np.arange(k)]
        self._best_scores[updated_queries], self._best_ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )
        self._floors[updated_queries] = np.maximum(
            self._floors[updated_queries], scores[top_k[:, -1]]
        )
