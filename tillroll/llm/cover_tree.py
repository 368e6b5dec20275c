"""In-memory cover tree for the lower levels, whose unit vectors fit in a single task.

Each node covers its points within a radius. Its children form an epsilon-net at about half that
radius: their centres are more than epsilon apart, and every point is within epsilon of a centre
(Beygelzimer, Kakade and Langford, 2006). Points stay in the parent node if their child would be
too small to be worth traversing.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MIN_NODE_POINTS = 16
CHUNK_ROWS = 256
# Distances are derived from dot products, so smaller values are indistinguishable from zero.
TOLERANCE = 1e-6

Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class Node(NamedTuple):
    """A node covering points ``[start, stop)``; those in ``[start, split)`` belong to no child."""

    parent: int
    start: int
    split: int
    stop: int
    centre: int
    radius: float


class CoverTree:
    """A cover tree over unit vectors stored in tree order. The first node is the root."""

    def __init__(self, points: np.ndarray, nodes: list[Node]) -> None:
        self.points = points
        self.root = nodes[0]
        self._children = {node: [] for node in nodes}
        for node in nodes[1:]:
            self._children[nodes[node.parent]].append(node)

    def links_with(self, other: "CoverTree", min_cosine: float) -> Iterator[Block]:
        """Run a dual-tree traversal, yielding each candidate pair in exactly one block.

        A block holds point indices in this tree, point indices in ``other``, and a boolean matrix
        marking the pairs whose cosine similarity is at least ``min_cosine``.
        """
        stack = [(self.root, other.root)]
        while stack:
            node, other_node = stack.pop()
            yield from other._compare(
                other_node, self.points, _own_point_indices(node), min_cosine
            )
            transposed = self._descend(
                node, other.points, _own_point_indices(other_node), min_cosine
            )
            yield from (
                (rows, other_rows, mask.T) for other_rows, rows, mask in transposed
            )

            children, other_children = self._children[node], other._children[other_node]
            centres, radii = self._balls(children)
            in_range = (
                other._clearances(other_node, centres) - radii
                <= chord_distance(min_cosine) + TOLERANCE
            )
            stack += [
                (children[i], other_children[j])
                for j, i in np.argwhere(in_range).tolist()
            ]

    def _compare(
        self, node: Node, points: np.ndarray, rows: np.ndarray, min_cosine: float
    ) -> Iterator[Block]:
        """Compare the given ``rows`` of ``points`` with the subtree rooted at ``node``."""
        own_points = self.points[node.start : node.split]
        for start in range(0, len(rows) if len(own_points) else 0, CHUNK_ROWS):
            chunk = rows[start : start + CHUNK_ROWS]
            yield chunk, _own_point_indices(node), points[
                chunk
            ] @ own_points.T >= min_cosine
        yield from self._descend(node, points, rows, min_cosine)

    def _descend(
        self, node: Node, points: np.ndarray, rows: np.ndarray, min_cosine: float
    ) -> Iterator[Block]:
        """Recurse into each child of ``node`` with only the ``rows`` close enough to match."""
        if len(rows) and self._children[node]:
            in_range = (
                self._clearances(node, points[rows])
                <= chord_distance(min_cosine) + TOLERANCE
            )
            for i in np.flatnonzero(in_range.any(axis=1)):
                yield from self._compare(
                    self._children[node][i], points, rows[in_range[i]], min_cosine
                )

    def _clearances(self, node: Node, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each child's subtree to each point."""
        centres, radii = self._balls(self._children[node])
        return chord_distance(centres @ points.T) - radii[:, None]

    def _balls(self, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
        return self.points[[n.centre for n in nodes]], np.array(
            [n.radius for n in nodes]
        )


def build_tree(points: np.ndarray) -> tuple[np.ndarray, list[Node]]:
    """Build a cover tree, returning the indices that put ``points`` in tree order and the nodes."""
    order, nodes = [], []

    def add_subtree(indices: np.ndarray, parent: int) -> None:
        radius = distances_to_centre(points[indices], points[indices[0]]).max()
        groups = (
            []
            if radius < TOLERANCE
            else net(points[indices], child_cover_radius(radius))
        )
        children = [indices[group] for group in groups if len(group) >= MIN_NODE_POINTS]
        start, node_index = len(order), len(nodes)
        order.extend(np.setdiff1d(indices, np.concatenate([indices[:0], *children])))
        nodes.append(
            Node(parent, start, len(order), start + len(indices), indices[0], radius)
        )
        for child in children:
            add_subtree(child, node_index)

    add_subtree(np.arange(len(points)), -1)
    positions = np.argsort(order).tolist()
    return np.array(order), [
        node._replace(centre=positions[node.centre]) for node in nodes
    ]


def net(points: np.ndarray, cover_radius: float) -> list[np.ndarray]:
    """Build a greedy epsilon-net and return the point indices of each group, centre first.

    Every point is within ``cover_radius`` of its centre, and centres are further apart than that.
    """
    groups = []
    unassigned = np.ones(len(points), bool)
    while unassigned.any():
        remaining = np.flatnonzero(unassigned)
        chunk = remaining[:CHUNK_ROWS]
        in_range = points[chunk] @ points[remaining].T >= 1 - cover_radius**2 / 2
        np.fill_diagonal(in_range, True)
        for centre, mask in zip(chunk, in_range):
            if unassigned[centre]:
                group = remaining[mask]
                groups.append(group[unassigned[group]])
                unassigned[group] = False
    return groups


def child_cover_radius(radius: float) -> float:
    """Return the next power of two safely below ``radius``, so no child covers the whole node."""
    return 2.0 ** np.floor(np.log2(0.99 * radius))


def chord_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def distances_to_centre(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return chord_distance(points @ centre)


def _own_point_indices(node: Node) -> np.ndarray:
    return np.arange(node.start, node.split)
