"""Reduce the edges found by a task to a spanning forest with at most one edge per row."""

import numpy as np


class UnionFind:
    """Vectorised union-find. Elements are indices into ``ids``; equal ids share a node."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._node = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def roots(self, indices: np.ndarray | int) -> np.ndarray:
        return self._root[self._node[indices]]

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (disjoint := self.roots(left) != self.roots(right)).any():
            left, right = left[disjoint], right[disjoint]
            left_roots = self.roots(left)
            right_roots = self.roots(right)
            np.minimum.at(
                self._root,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def edges(self) -> list[tuple[int, int]]:
        """Return (id, root id) for every non-root id. The root is the lowest id in its set."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        return list(
            zip(
                self._ids[non_roots].tolist(), self._ids[self._root[non_roots]].tolist()
            )
        )
