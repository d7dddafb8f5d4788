"""A KD-tree for exact, batched maximum inner product search."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

INT64_INFO = np.iinfo(np.int64)
NO_SCORE, NO_ID = INT64_INFO.min, INT64_INFO.max


class TopKHits:
    """The running top ``k`` hits per query, ordered by descending score, then ascending ID.

    Each list is initialized with a *floor*: the k-th hit from previous searches. Hits that do not
    outrank it are discarded, and these placeholder entries are not reported.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray) -> None:
        self.k = k
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.is_hit = np.zeros(self.ids.shape, bool)

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of hits that would enter the top k. ``scores`` has one row per query."""
        kth_scores = self.scores[query_indices, -1:]
        kth_ids = self.ids[query_indices, -1:]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))

    def add(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge hits, given as three parallel arrays, into the top k."""
        affected = np.unique(query_indices)
        is_hit = np.concatenate(
            [self.is_hit[affected].ravel(), np.ones(len(query_indices), bool)]
        )
        query_indices = np.concatenate([np.repeat(affected, self.k), query_indices])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(self.k)
        ]
        self.scores[affected], self.ids[affected] = (
            scores[top_indices],
            ids[top_indices],
        )
        self.is_hit[affected] = is_hit[top_indices]


@dataclass(frozen=True)
class _Node:
    low: np.ndarray
    high: np.ndarray
    least_id: np.int64
    rows: np.ndarray
    children: tuple[_Node, ...]


class KdTree:
    """A KD-tree over integer points with tight bounding boxes.

    Nodes split at the median of their widest dimension. Rows are halved by position, so the tree
    stays balanced even if all points are equal.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self._ids = ids
        self._points = points
        self._leaf_size = leaf_size
        self._root = self._grow(np.arange(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKHits
    ) -> int:
        """Add each query's highest-scoring points to ``top_k``, excluding those with its own ID.

        Nodes are visited best-first by upper bound. Each node tracks the queries for which it may
        still contain a hit, so they can all be scored with one matrix multiplication.

        Returns:
            The number of inner products computed after pruning.
        """
        dtype = _select_exact_dtype(queries, self._points)
        queries = queries.astype(dtype)
        queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        heap = []
        tie_breaker = count()
        num_comparisons = 0

        def enqueue(node: _Node, query_indices: np.ndarray) -> None:
            corners = np.concatenate([node.high, node.low]).astype(dtype)
            bounds = _to_int64(queries_by_sign[query_indices] @ corners)
            heapq.heappush(
                heap,
                (-int(bounds.max()), next(tie_breaker), node, query_indices, bounds),
            )

        enqueue(self._root, np.arange(len(queries)))
        while heap:
            _, _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[
                top_k.beaten_by(query_indices, bounds[:, None], node.least_id)[:, 0]
            ]
            if len(query_indices) == 0:
                continue
            for child in node.children:
                enqueue(child, query_indices)
            if not node.children:
                scores = _to_int64(
                    queries[query_indices] @ self._points[node.rows].astype(dtype).T
                )
                ids = self._ids[node.rows]
                scores[query_ids[query_indices, None] == ids] = NO_SCORE
                _update_top_k(top_k, query_indices, scores, ids)
                num_comparisons += scores.size
        return num_comparisons

    def _grow(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        low, high = points.min(axis=0), points.max(axis=0)
        children = ()
        if len(rows) > self._leaf_size:
            split_dim = np.argmax(high.astype(float) - low)
            sorted_rows = rows[np.lexsort((self._ids[rows], points[:, split_dim]))]
            children = tuple(
                self._grow(half) for half in np.array_split(sorted_rows, 2)
            )
        return _Node(low, high, self._ids[rows].min(), rows, children)


def _update_top_k(
    top_k: TopKHits, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> None:
    rows, columns = np.nonzero(
        top_k.beaten_by(query_indices, scores, ids) & (scores != NO_SCORE)
    )
    if len(rows):
        top_k.add(query_indices[rows], scores[rows, columns], ids[columns])


def _select_exact_dtype(queries: np.ndarray, points: np.ndarray) -> type:
    """Use doubles for speed if all inner products stay exact; otherwise use Python integers."""
    max_abs_query, max_abs_point = (
        max(int(arr.max()), -int(arr.min())) for arr in (queries, points)
    )
    return float if max_abs_query * max_abs_point * points.shape[1] < 2**53 else object


def _to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, -INT64_INFO.max, INT64_INFO.max)
    return scores.astype(np.int64)
