"""Partition series into balanced k-d tree cells for distributed neighbour search."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillroll.functions.chance import uniform
from tillroll.operators.arrays import squared_norms, to_list_array, to_matrix
from tillroll.operators.frequency import top_n_per_group

MIN_LEVELS = 2
MAX_LEVELS = 20
LEVELS_PER_PASS = 10
SAMPLE_PER_CELL = 32
PROBES_PER_CHUNK = 256


@dataclass(frozen=True)
class KDTree:
    """A median-split k-d tree. The root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    It stores only splits, not data points: at most ``2 ** MAX_LEVELS`` of them, about 12 MB.
    """

    axis: np.ndarray
    cut: np.ndarray

    @property
    def levels(self) -> int:
        return len(self.cut).bit_length() - 1

    def home(self, series: str) -> Column:
        """Return the id of the leaf cell that contains each series."""

        @arrow_udf("bigint")
        def find_leaf_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(self._descend(to_matrix(vectors)))

        return find_leaf_cell(series)

    def around(self, series: str, squared_radius: Column) -> Column:
        """Return the cells within the search radius of each series, excluding its own cell."""

        @arrow_udf("array<bigint>")
        def find_nearby_cells(vectors: pa.Array, squared_radii: pa.Array) -> pa.Array:
            points, squared_radii = to_matrix(vectors), np.asarray(squared_radii)
            starts = range(0, len(points), PROBES_PER_CHUNK)
            chunks = (slice(start, start + PROBES_PER_CHUNK) for start in starts)
            return pa.concat_arrays(
                [self._reach(points[chunk], squared_radii[chunk]) for chunk in chunks]
            )

        return find_nearby_cells(series, squared_radius)

    def _descend(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            )
        return node

    def _reach(self, points: np.ndarray, squared_radii: np.ndarray) -> pa.ListArray:
        """Traverse the tree, pruning branches whose bounding box is outside the search radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        box_offsets = np.zeros_like(points)
        for _ in range(self.levels):
            split_offset = points[point_idx, self.axis[node]] - self.cut[node]
            near_child = 2 * node + (split_offset > 0)
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(node)), self.axis[node]] = split_offset
            visit_far = squared_norms(far_offsets) <= squared_radii[point_idx]
            point_idx = np.concatenate([point_idx, point_idx[visit_far]])
            node = np.concatenate([near_child, near_child[visit_far] ^ 1])
            box_offsets = np.concatenate([box_offsets, far_offsets[visit_far]])
        point_idx = point_idx[len(points) :]
        node = node[len(points) :]
        order = np.argsort(point_idx, kind="stable")
        return to_list_array(node[order], point_idx[order], len(points))


def build_kd_tree(points: DataFrame, count: int, cell_size: int) -> KDTree:
    """Build a k-d tree over ``count`` points with roughly ``cell_size`` or fewer per cell.

    In each pass, one task per cell splits it further using a bounded sample. The splits only
    affect load balancing: a search finds the same neighbours wherever they are placed.
    """
    levels = min(MAX_LEVELS, max(MIN_LEVELS, math.ceil(math.log2(count / cell_size))))
    tree = KDTree(np.zeros(1, np.int32), np.zeros(1))
    while tree.levels < levels:
        tree = _grow_tree(
            tree, min(LEVELS_PER_PASS, levels - tree.levels), points, count
        )
    return tree


def _grow_tree(tree: KDTree, levels: int, points: DataFrame, count: int) -> KDTree:
    def split_cell(sample: pa.Table) -> pa.Table:
        root = sample["cell"][0].as_py()
        return pa.Table.from_pylist(
            _compute_median_splits(to_matrix(sample["series"]), root, levels)
        )

    n_cells = 2 ** (tree.levels + levels)
    sample = (
        points.withColumn("lot", uniform(0, "position"))
        .filter(col("lot") < SAMPLE_PER_CELL * n_cells / count)
        .select(tree.home("series").alias("cell"), "series", "lot")
    )
    splits = (
        top_n_per_group(
            sample, ["cell"], ["lot"], 2 * SAMPLE_PER_CELL * 2**levels, "draw"
        )
        .groupBy("cell")
        .applyInArrow(split_cell, "node bigint, axis bigint, cut double")
        .toArrow()
    )
    axes = np.zeros(n_cells, np.int32)
    thresholds = np.full(n_cells, np.inf)
    axes[: len(tree.axis)], thresholds[: len(tree.cut)] = tree.axis, tree.cut
    nodes = splits["node"].to_numpy()
    axes[nodes], thresholds[nodes] = splits["axis"].to_numpy(), splits["cut"].to_numpy()
    return KDTree(axes, thresholds)


def _compute_median_splits(points: np.ndarray, node: int, levels: int) -> list[dict]:
    if levels == 0 or len(points) == 0:
        return []
    p10, median, p90 = np.quantile(points, [0.1, 0.5, 0.9], axis=0, method="lower")
    axis = int(np.argmax(p90 - p10))
    above_median = points[:, axis] > median[axis]
    return [
        {"node": node, "axis": axis, "cut": float(median[axis])},
        *_compute_median_splits(points[~above_median], 2 * node, levels - 1),
        *_compute_median_splits(points[above_median], 2 * node + 1, levels - 1),
    ]
