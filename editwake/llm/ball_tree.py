"""Exact maximum inner product search in one shard, using branch and bound (Ram and Gray, 2012)."""

import heapq
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

_LEAF_SIZE = 256
# Relative tolerance added to bounds, so rounding never prunes a node with a top-k result or a tie.
_BOUND_TOLERANCE = 1e-9
_EXACT_FLOAT_LIMIT = 2.0**52


class BallTreeNode:
    """A bounding ball over integer vectors. Leaves hold vectors and ids, others two children."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.centre = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - self.centre, axis=1)
        self.reach = distances.max() + np.linalg.norm(self.centre)
        self.radius = distances.max() + _BOUND_TOLERANCE * self.reach
        self.children: list[BallTreeNode] = []
        if len(ids) <= _LEAF_SIZE:
            self.vectors, self.ids = vectors, ids
            return
        left_pivot = vectors[distances.argmax()].astype(float)
        right_pivot = vectors[np.linalg.norm(vectors - left_pivot, axis=1).argmax()]
        split_order = np.argsort(vectors @ (right_pivot - left_pivot))
        self.children = [
            BallTreeNode(vectors[half], ids[half])
            for half in np.array_split(split_order, 2)
        ]


class TopKSearch:
    """Tracks each query's top `k` `scores` and `ids`, by descending score and then ascending id.

    `floors` are per-query lower bounds: scores that k vectors in other shards are known to reach.
    """

    def __init__(
        self, queries: np.ndarray, floors: np.ndarray, k: int, own: np.ndarray | None
    ):
        self.queries = queries
        self.floors = floors.copy()
        self.own = own
        self.norms = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)

    def run(self, root: BallTreeNode) -> None:
        """Visit nodes best-first by upper bound, pruning queries that a node cannot improve."""
        heap, tiebreaker = [], count()

        def enqueue(node: BallTreeNode, query_indices: np.ndarray) -> None:
            bounds = (
                self.queries[query_indices] @ node.centre
                + self.norms[query_indices] * node.radius
            )
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, query_indices, bounds)
            )

        enqueue(root, np.arange(len(self.queries)))
        while heap:
            *_, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[bounds >= self.floors[query_indices]]
            if not len(query_indices):
                continue
            for child in node.children:
                enqueue(child, query_indices)
            if not node.children:
                self._score(node, query_indices)

    def _score(self, leaf: BallTreeNode, query_indices: np.ndarray) -> None:
        dtype = (
            float
            if self.norms[query_indices].max() * leaf.reach < _EXACT_FLOAT_LIMIT
            else np.int64
        )
        scores = (
            self.queries[query_indices].astype(dtype) @ leaf.vectors.T.astype(dtype)
        ).astype(np.int64)
        if self.own is not None:
            scores[self.own[query_indices, None] == leaf.ids] = NO_SCORE
        scores[scores < self.floors[query_indices, None]] = NO_SCORE
        has_candidates = scores.max(axis=1) > NO_SCORE
        query_indices = query_indices[has_candidates]
        scores = scores[has_candidates]
        ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(leaf.ids, scores.shape)]
        )
        scores = np.hstack([self.scores[query_indices], scores])
        top_k_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k_indices, axis=1)
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )
