"""Exact maximum inner product search in one shard, by branch and bound (Ram and Gray, KDD 2012).

For a query ``q``, scores in a ball with centre ``c`` and radius ``r`` are at most ``dot(q, c) + norm(q) * r``. A batch
of queries traverses the tree together, highest bound first, and each query prunes nodes that can't reach its kth score.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 256

# Sentinel threshold for a query that has fewer than k results so far.
NO_SCORE = np.iinfo(np.int64).min

# Padding for each radius, relative to the radius plus the centre's norm. It far exceeds any rounding error in a bound.
_BOUND_TOLERANCE = 1e-9


class TopKResults:
    """The top ``k`` results for each query in a batch, ordered by score descending, then id ascending.

    Each query starts with a threshold, its kth result from other searches. Only results that outrank it are accepted.
    """

    def __init__(self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray):
        self._bar_scores = threshold_scores[:, None]
        self._bar_ids = threshold_ids[:, None]
        self._scores, self._ids = self._bar_scores.repeat(
            k, axis=1
        ), self._bar_ids.repeat(k, axis=1)

    def kth_scores(self, query_indices: np.ndarray) -> np.ndarray:
        """Return each given query's kth score, the minimum that a new result must reach."""
        return self._scores[query_indices, -1]

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        allowed: np.ndarray,
    ) -> None:
        """Merge a score matrix (one row per query, one column per id) into the top k, masked by ``allowed``."""
        kth_score = self._scores[query_indices, -1:]
        kth_id = self._ids[query_indices, -1:]
        row, column = np.nonzero(
            allowed & ((scores > kth_score) | ((scores == kth_score) & (ids < kth_id)))
        )
        changed_queries = np.unique(query_indices[row])
        k = self._scores.shape[1]
        all_query_indices = np.concatenate(
            [changed_queries.repeat(k), query_indices[row]]
        )
        all_scores = np.concatenate(
            [self._scores[changed_queries].ravel(), scores[row, column]]
        )
        all_ids = np.concatenate([self._ids[changed_queries].ravel(), ids[column]])
        order = np.lexsort((all_ids, ~all_scores, all_query_indices))
        top_indices = order[
            np.searchsorted(all_query_indices[order], changed_queries)[:, None]
            + np.arange(k)
        ]
        self._scores[changed_queries], self._ids[changed_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of the results that outrank their initial threshold."""
        is_new = (self._scores != self._bar_scores) | (self._ids != self._bar_ids)
        return np.nonzero(is_new)[0], self._ids[is_new], self._scores[is_new]


@dataclass(frozen=True, eq=False)
class _Ball:
    centre: np.ndarray
    radius: float
    members: np.ndarray
    halves: tuple["_Ball", ...]


class BallTree:
    """A ball tree over one or more integer vectors, whose inner products must fit in 64 bits.

    Attributes:
        scored: Number of inner products computed across all searches so far.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._root = self._enclose(np.arange(len(ids)))
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKResults
    ) -> None:
        """Search the tree and update ``top_k`` in place, excluding points with the query's own id."""
        float_queries = queries.astype(np.float64)
        query_norms = np.linalg.norm(float_queries, axis=1)
        # Floating point is much faster, and is exact for integers as long as no sum exceeds 2^53.
        max_abs_score = query_norms.max() * (
            np.linalg.norm(self._root.centre) + self._root.radius
        )
        query_matrix = float_queries if max_abs_score < 2**52 else queries
        heap, tiebreaker = [], count()

        def enqueue(ball: _Ball, active: np.ndarray) -> None:
            bounds = (
                float_queries[active] @ ball.centre + query_norms[active] * ball.radius
            )
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), ball, active, bounds)
            )

        enqueue(self._root, np.arange(len(queries)))
        while heap:
            *_, ball, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.kth_scores(active)]
            if not len(active):
                continue
            for child in ball.halves:
                enqueue(child, active)
            if not ball.halves:
                ids = self._ids[ball.members]
                points = self._vectors[ball.members].astype(query_matrix.dtype)
                scores = (query_matrix[active] @ points.T).astype(np.int64)
                top_k.offer(active, ids, scores, allowed=query_ids[active, None] != ids)
                self.scored += scores.size

    def _enclose(self, indices: np.ndarray) -> _Ball:
        """Build a subtree by splitting along the axis between two distant points. A median split handles duplicates."""
        points = self._vectors[indices].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(indices) <= self._leaf_size:
            return _Ball(centre, radius, indices, ())
        pivot = points[distances.argmax()]
        axis = points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
        sorted_indices = indices[np.argsort(points @ axis, kind="stable")]
        return _Ball(
            centre,
            radius,
            indices,
            tuple(map(self._enclose, np.array_split(sorted_indices, 2))),
        )
