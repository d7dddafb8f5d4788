"""Task-local union-find, so that each task emits one row per node instead of one per edge."""

from __future__ import annotations

import numpy as np


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component after adding edges ``(left[i], right[i])``.

    Args:
        roots: Each node's root before adding these edges; ``arange(nodes)`` if there are no prior edges.
    """
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
