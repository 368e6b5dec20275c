"""k-means clustering that is deterministic for a given seed, regardless of partitioning.

MLlib's ``KMeans`` uses a single partition-dependent initialization, which can converge to a poor
local optimum. This module samples multiple k-means++ initializations from all rows and refines
them on all rows. The runs share each pass over the data, so they add computation but no extra I/O.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, struct, transform

from tillroll.functions.chance import uniform
from tillroll.operators.arrays import squared_norms, to_matrix
from tillroll.sources.scratch import materialize_with_metric

N_INITS = 32
MAX_ITERATIONS = 100
CONVERGENCE_THRESHOLD = 0.01


@dataclass(frozen=True)
class _IterationStats:
    """Per-run statistics from one iteration.

    Holds the cluster means and sizes, the number of reassigned points, and the sum of squared
    distances (``squares``) to the centroids before the update.
    """

    means: np.ndarray
    sizes: np.ndarray
    n_moved: np.ndarray
    squares: np.ndarray


def k_means(
    points: DataFrame, key: str, k: int, seed: int, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Replace ``vector`` with a zero-based ``cluster`` id and the ``distance`` to its mean.

    Clusters are numbered by descending size. Iteration stops when, in the best-fitting run, the
    fraction of points closer to another cluster's mean is at most ``CONVERGENCE_THRESHOLD``.
    Raises ``RuntimeError`` if it does not converge within ``max_passes`` iterations.
    """
    points, n_points = materialize_with_metric(points, count("*"))
    if n_points == 0:
        return points.drop("vector").withColumns(
            {"cluster": lit(0), "distance": lit(0.0)}
        )

    centroids = _init_centroids(points, key, k, seed)
    stats = _compute_iteration_stats(points, centroids, centroids)
    for _ in range(max_passes):
        next_stats = _compute_iteration_stats(points, stats.means, centroids)
        # Pick the first of the runs tied within rounding error, so partitioning has no effect.
        best_run = np.argmax(
            np.isclose(next_stats.squares, next_stats.squares.min(), rtol=1e-9, atol=0)
        )
        if next_stats.n_moved[best_run] <= CONVERGENCE_THRESHOLD * n_points:
            return _assign_clusters(
                points,
                centroids[best_run],
                stats.means[best_run],
                stats.sizes[best_run],
            )
        centroids, stats = stats.means, next_stats
    raise RuntimeError(f"the clusters have not settled after {max_passes} passes")


def _init_centroids(points: DataFrame, key: str, k: int, seed: int) -> np.ndarray:
    """Sample ``k`` initial centroids for each run using k-means++.

    Rows are weighted by squared distance to the nearest centroid chosen so far. Each row's priority
    is its weight divided by an exponential variate, and the highest-priority row is selected.
    """
    run_ids, centroids = list(range(N_INITS)), []

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            priorities = -1 / np.log1p(-to_matrix(batch["draws"]).T)
            for run_id, run_centroids in enumerate(
                np.stack(centroids, axis=1) if centroids else ()
            ):
                priorities[run_id] *= squared_norms(
                    matrix
                    - run_centroids[_find_nearest_centroids(matrix, run_centroids)]
                )
            candidates = batch["vector"].take(priorities.argmax(axis=1))
            yield pa.record_batch(
                {
                    "start": run_ids,
                    "speed": priorities.max(axis=1),
                    "vector": candidates,
                }
            )

    for step in range(k):
        random_values = transform(
            lit(run_ids), lambda run_id: uniform(seed, lit(step), run_id, key)
        )
        selected = (
            points.select("vector", random_values.alias("draws"))
            .mapInArrow(
                sample_candidates, "start bigint, speed double, vector array<double>"
            )
            .groupBy("start")
            .agg(F.max(struct("speed", "vector"))["vector"])
        )
        centroids.append([vector for _, vector in sorted(selected.collect())])
    return np.stack(centroids, axis=1)


def _compute_iteration_stats(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> _IterationStats:
    """Assign each point to its nearest centroid and aggregate statistics for each run.

    A point counts as moved if its new cluster is closer than the one ``prev_centroids`` assigned.
    """

    def sum_by_cluster(
        matrix: np.ndarray, current: np.ndarray, previous: np.ndarray
    ) -> np.ndarray:
        labels = _find_nearest_centroids(matrix, current)
        squared_distances = squared_norms(matrix - current[labels])
        improvement = (
            squared_norms(matrix - current[_find_nearest_centroids(matrix, previous)])
            - squared_distances
        )
        moved = improvement > 1e-14 * squared_norms(matrix)
        point_stats = np.column_stack(
            [matrix, np.ones(len(matrix)), moved, squared_distances]
        )
        return np.eye(len(current))[labels].T @ point_stats

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = 0
        for matrix in (to_matrix(batch["vector"]) for batch in batches):
            sums += np.ravel(
                [sum_by_cluster(matrix, *run) for run in zip(centroids, prev_centroids)]
            )
        if np.ndim(sums):
            yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    totals = (
        points.select("vector")
        .mapInArrow(aggregate_partition, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    sums = totals.sort_by("entry")[1].to_numpy().reshape(*centroids.shape[:2], -1)
    sizes = sums[..., -3:-2]
    means = np.where(sizes > 0, sums[..., :-3] / np.maximum(sizes, 1), centroids)
    return _IterationStats(means, sizes[..., 0], *sums[..., -2:].sum(axis=1).T)


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, means: np.ndarray, sizes: np.ndarray
) -> DataFrame:
    size_ranks = np.argsort(np.argsort(-sizes, kind="stable")).astype(np.int32)

    @arrow_udf("cluster int, distance double")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        labels = _find_nearest_centroids(matrix, centroids)
        distances = np.sqrt(squared_norms(matrix - means[labels]))
        return pa.StructArray.from_arrays(
            [size_ranks[labels], distances], ["cluster", "distance"]
        )

    passthrough_cols = [name for name in points.columns if name != "vector"]
    return points.withColumn("place", predict_cluster("vector")).select(
        *passthrough_cols, "place.*"
    )


def _find_nearest_centroids(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(squared_norms(centroids) - 2 * (matrix @ centroids.T), axis=1)
