"""A ball tree for branch-and-bound maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
import io
from typing import NamedTuple

import numpy as np

NO_SCORE = -(2**63)
# Products that overflow int64 are clamped to +/- this value, so they still rank above or below all others.
OUT_OF_RANGE = 2**63 - 1
LEAF_SIZE = 64

# Relative slack added to upper bounds. It far exceeds any floating-point error, so ties are never pruned.
_ROUNDING_TOLERANCE = 1e-9


def downcast_vectors(vectors: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer dtype that fits all values, or return the input if none does."""
    min_dtype = np.min_scalar_type(
        min(int(vectors.min(initial=0)), -int(vectors.max(initial=0)) - 1)
    )
    return vectors if min_dtype.hasobject else vectors.astype(min_dtype)


class QueryBatch:
    """A batch of query vectors and their running top-``k`` results, accumulated across trees.

    :ivar needed: each query's minimum qualifying score: initially ``min_scores``, later the k-th best score.
    :ivar scores: each query's top scores, padded with ``NO_SCORE``; ``hits`` holds the corresponding ids.
    """

    @np.errstate(over="ignore")
    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.ids = ids
        self._vectors = vectors
        self.points = vectors.astype(np.float64)
        self.lengths = np.linalg.norm(self.points, axis=1)
        self.needed = min_scores.copy()
        self.hits = np.zeros((len(ids), k), np.int64)
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.products_computed = 0

    def _products(self, active: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using float64 where no sum can reach 2**53 and Python integers otherwise."""
        points = vectors.astype(np.float64)
        scores = (self.points[active] @ points.T).astype(np.int64)
        norms = np.linalg.norm(points, axis=1)
        if not self.lengths[active].max() * norms.max() < 2**52:
            for row, column in np.argwhere(
                ~(np.outer(self.lengths[active], norms) < 2**52)
            ):
                exact_score = sum(
                    int(a) * int(b)
                    for a, b in zip(self._vectors[active[row]], vectors[column])
                )
                scores[row, column] = max(-OUT_OF_RANGE, min(exact_score, OUT_OF_RANGE))
        self.products_computed += scores.size
        return scores

    def compare(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score candidates and update the ``active`` queries' top-k. Skip self-matches and break ties by smaller id."""
        scores = self._products(active, vectors)
        rows, columns = np.divmod(
            np.flatnonzero(scores >= self.needed[active, None]), len(ids)
        )
        is_not_self = ids[columns] != self.ids[active[rows]]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        k = self.hits.shape[1]
        updated = active[np.unique(rows)]
        query_indices = np.concatenate([np.repeat(updated, k), active[rows]])
        ids = np.concatenate([self.hits[updated].ravel(), ids[columns]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[rows, columns]])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
        ]
        self.hits[updated], self.scores[updated] = ids[top_k], scores[top_k]
        self.needed[updated] = np.maximum(
            self.needed[updated], self.scores[updated, -1]
        )


class BallTree(NamedTuple):
    """An array-backed ball tree over one or more vectors. Node 0 is the root.

    :ivar reaches: the maximum vector norm in each node.
    :ivar ranges: each node's index range in ``ids`` and ``vectors``.
    :ivar first_children: the index of the first of each node's two children, or 0 for a leaf.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    reaches: np.ndarray
    ranges: np.ndarray
    first_children: np.ndarray

    @classmethod
    @np.errstate(over="ignore", invalid="ignore")
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> BallTree:
        """Build a tree by median splits along the axis between two distant pivots, so duplicates cannot unbalance it."""
        points = vectors.astype(np.float64)
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        nodes = []
        for start, end in ranges:
            node_points = points[order[start:end]]
            first_child = 0
            centroid = node_points.mean(axis=0)
            max_norm = np.linalg.norm(node_points, axis=1).max()
            distances = np.linalg.norm(node_points - centroid, axis=1)
            if end - start > leaf_size:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.argsort(node_points @ (pivot_b - pivot_a), kind="stable")
                ]
                first_child = len(ranges)
                middle = (start + end) // 2
                ranges += [(start, middle), (middle, end)]
            slack = _ROUNDING_TOLERANCE * max_norm
            nodes.append(
                (
                    centroid,
                    distances.max() + slack,
                    max_norm + slack,
                    (start, end),
                    first_child,
                )
            )
        return cls(
            ids[order], downcast_vectors(vectors[order]), *map(np.array, zip(*nodes))
        )

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))

    def _upper_bounds(
        self, node: int, points: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return each query's score upper bound for a node: ``min(q @ centroid + radius * |q|, max_norm * |q|)``."""
        ball_bounds = np.nan_to_num(
            points @ self.centres[node] + self.radii[node] * norms,
            nan=np.inf,
            neginf=np.inf,
        )
        return np.maximum(np.fmin(ball_bounds, self.reaches[node] * norms), NO_SCORE)

    @np.errstate(over="ignore", invalid="ignore")
    def search(self, queries: QueryBatch) -> None:
        """Search this tree and update each query's top-k results in place.

        The batch shares one best-first traversal. The node whose upper bound most exceeds any query's k-th score is
        expanded first, and only for the queries whose results it can still improve.
        """
        heap = [
            (
                0.0,
                0,
                np.arange(len(queries.ids)),
                self._upper_bounds(0, queries.points, queries.lengths),
            )
        ]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= queries.needed[active]]
            first_child = self.first_children[node]
            if len(active) and first_child:
                points = queries.points[active]
                norms = queries.lengths[active]
                min_scores = queries.needed[active]
                for child in (first_child, first_child + 1):
                    bounds = self._upper_bounds(child, points, norms)
                    priority = (
                        bounds - np.where(min_scores == NO_SCORE, 0, min_scores)
                    ).max()
                    heapq.heappush(heap, (-priority, child, active, bounds))
            elif len(active):
                leaf_slice = slice(*self.ranges[node])
                queries.compare(active, self.ids[leaf_slice], self.vectors[leaf_slice])
