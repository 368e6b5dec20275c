"""Brute-force references for the search and matching operators, in exact integer arithmetic."""

import math
from itertools import combinations

import numpy as np

from tests.compare import connect_duckdb
from tillroll.plans.customers.sql import LOYAL_CUSTOMER_RECEIPTS
from tillroll.plans.stores.sql import COMPLETE_PANEL


class Series:
    """Integer time series keyed by unit, with precomputed pairwise squared distances."""

    def __init__(self, series: dict) -> None:
        self.ids = sorted(series)
        self.row = {unit: row for row, unit in enumerate(self.ids)}
        self.values = np.array([series[unit] for unit in self.ids], dtype=np.int64)
        self.squares = np.array(
            [((self.values - vector) ** 2).sum(axis=1) for vector in self.values]
        )
        self._order = np.argsort(self.squares, axis=1, kind="stable").tolist()

    def weeks(self, week_slice: slice) -> "Series":
        return Series(dict(zip(self.ids, self.values[:, week_slice])))

    def distance(self, a, b) -> float:
        return math.sqrt(self.squares[self.row[a], self.row[b]])

    def mean(self, units) -> float:
        return self.values[[self.row[unit] for unit in units]].mean()

    def neighbours(self, unit, n: int) -> list:
        return [
            self.ids[row]
            for row in self._order[self.row[unit]]
            if self.ids[row] != unit
        ][:n]

    def controls(self, members) -> list:
        """Return each member's nearest unused control, in ascending member order.

        The control is None once all candidates are used.
        """
        used, controls = set(members), []
        for member in sorted(members):
            by_distance = (self.ids[row] for row in self._order[self.row[member]])
            controls.append(
                next((unit for unit in by_distance if unit not in used), None)
            )
            used.add(controls[-1])
        return controls

    def twins(self) -> dict:
        matches = {}
        for a, b in sorted(
            combinations(range(len(self.ids)), 2), key=lambda p: self.squares[p]
        ):
            if self.ids[a] not in matches and self.ids[b] not in matches:
                matches[self.ids[a]], matches[self.ids[b]] = self.ids[b], self.ids[a]
        return matches


def store_revenue_series(data_dir: str) -> Series:
    """Return the weekly revenue of each panel store, in cents."""
    query = f"""
        SELECT store_id, list((total_rto * 100)::BIGINT ORDER BY week)
        FROM ({COMPLETE_PANEL}) GROUP BY store_id
    """
    return Series(dict(connect_duckdb(data_dir).sql(query).fetchall()))


def card_spend_series(data_dir: str) -> Series:
    """Return the monthly spend of each loyal customer's card, in cents."""
    query = f"""
        SELECT card_no, list(cents ORDER BY month)
        FROM (
            SELECT card_no, month, (coalesce(sum(revenue), 0) * 100)::BIGINT AS cents
            FROM ({LOYAL_CUSTOMER_RECEIPTS}) GROUP BY ALL
        )
        GROUP BY card_no
    """
    return Series(dict(connect_duckdb(data_dir).sql(query).fetchall()))


def best_kmeans_cost(points: np.ndarray, k: int, n_init: int = 60) -> float:
    """Return the lowest sum of squares that Lloyd's algorithm finds in ``n_init`` random starts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, distances: np.ndarray, k: int
):
    """Assert that the clustering is consistent and close to the best reference k-means run.

    Distances must be to the assigned centroid, at least 99% of points must be assigned to their
    nearest centroid, and the cost must be within 5% of the reference.
    """
    assert set(labels) <= set(range(k))
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assigned_dist = np.linalg.norm(
        points - [centroids[label] for label in labels], axis=1
    )
    np.testing.assert_allclose(distances, assigned_dist, atol=1e-9)
    nearest_dist = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.99
    assert (assigned_dist**2).sum() <= 1.05 * best_kmeans_cost(points, k)
