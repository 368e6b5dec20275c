"""Fits the convex combination of donors that is closest to a target series.

The optimum needs at most one more donor than the series has entries, so this uses a working-set
method. A task solves each problem on a shortlist, Spark scores all donors against the residual,
and the best-scoring ones join the next shortlist, until the optimality gap is within tolerance.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
)

from tillroll.functions.vectors import dot, vector_subtract, norm
from tillroll.operators.arrays import squared_norms, to_matrix
from tillroll.operators.frequency import top_n_per_group
from tillroll.operators.placement import prepare_lookup_table, repartition_across_cores
from tillroll.sources.scratch import materialize, materialize_with_metric

SHORTLIST_SIZE = 512
TOLERANCE = 1e-4
MAX_TOLERANCE = 1e-2
MAX_STEPS = 1000

_SOLUTION_SCHEMA = (
    "problem bigint, chosen array<bigint>, weights array<double>, miss array<double>"
)


def fit_convex_weights(donors: DataFrame, shortlist: int = SHORTLIST_SIZE) -> DataFrame:
    """Fit non-negative donor weights that sum to 1 per ``problem``.

    ``donors`` has the integer ids ``problem`` and ``donor``, the donor's ``series`` and the
    problem's ``target``. The result has ``problem``, ``donor``, ``weight`` and ``error``, the
    Euclidean distance from the weighted combination to the target. The error exceeds the optimum
    by at most ``TOLERANCE`` times the target's norm. A problem that stalls earlier due to rounding
    is accepted if its optimality gap is within ``MAX_TOLERANCE``, and raises ``RuntimeError``
    otherwise.
    """
    offsets = materialize(
        donors.select(
            "problem",
            "donor",
            vector_subtract("series", "target").alias("offset"),
            (TOLERANCE * greatest(norm("target"), lit(1.0))).alias("tolerance"),
        )
    )
    scored = offsets.withColumns(
        {"weight": lit(0.0), "pull": norm("offset"), "error": lit(math.inf)}
    )
    # The smallest donor projection onto the residual (``pull``) is a lower bound on the error.
    optimality_gap = TOLERANCE * F.max(
        (col("error") - greatest("pull", lit(0.0))) / col("tolerance")
    )
    is_active = (optimality_gap > TOLERANCE) & bool_or(
        col("error") < col("earlier_error")
    )
    finished, n_active = [], 1
    while n_active:
        scored = _score_donors(scored, _solve_shortlists(scored, shortlist))
        progress = scored.groupBy("problem").agg(
            optimality_gap.alias("gap"), is_active.alias("open")
        )
        progress, n_active = materialize_with_metric(progress, count_if("open"))
        if stalled := progress.filter(
            ~col("open") & (col("gap") > MAX_TOLERANCE)
        ).first():
            raise RuntimeError(
                f"mix {stalled.problem} may be {stalled.gap:.1%} worse than the best"
            )
        finished.append(scored.join(progress.filter("open"), "problem", "left_anti"))
        scored = materialize(
            scored.join(progress.filter("open"), "problem", "left_semi")
        )
    return reduce(DataFrame.union, finished).select(
        "problem", "donor", "weight", "error"
    )


def _solve_shortlists(scored: DataFrame, shortlist: int) -> DataFrame:
    """Solve each problem over its current donors plus the candidates with the lowest ``pull``."""
    has_weight = col("weight") > 0
    candidates = top_n_per_group(
        scored.filter(~has_weight), ["problem"], ["pull", "donor"], shortlist, "n"
    )
    working_set = scored.filter(has_weight).unionByName(candidates.drop("n"))
    return (
        repartition_across_cores(working_set, "problem")
        .groupBy("problem")
        .applyInArrow(_solve_convex_weights, _SOLUTION_SCHEMA)
    )


def _score_donors(donors: DataFrame, solutions: DataFrame) -> DataFrame:
    """Update ``error`` and each donor's ``weight`` and ``pull`` (projection onto the residual)."""
    weight = try_element_at(map_from_arrays("chosen", "weights"), "donor")
    projection = try_divide(dot("offset", "miss"), norm("miss"))
    return donors.join(prepare_lookup_table(solutions), "problem").select(
        *("problem", "donor", "offset", "tolerance"),
        col("error").alias("earlier_error"),
        coalesce(weight, lit(0.0)).alias("weight"),
        coalesce(projection, lit(0.0)).alias("pull"),
        norm("miss").alias("error"),
    )


def _solve_convex_weights(shortlist: pa.Table) -> pa.Table:
    shortlist = shortlist.sort_by("donor")
    offsets = to_matrix(shortlist["offset"])
    support, weights = _find_min_norm_point(
        offsets, shortlist["tolerance"][0].as_py() / 10
    )
    return pa.table(
        {
            "problem": shortlist["problem"][:1],
            "chosen": [shortlist["donor"].to_numpy()[support]],
            "weights": [weights],
            "miss": [weights @ offsets[support]],
        }
    )


def _find_min_norm_point(
    points: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-norm point of a convex hull using Wolfe's method.

    Returns the indices of the supporting points and their weights.
    """
    support = np.array([np.argmin(squared_norms(points))])
    weights = np.ones(1)
    for _ in range(MAX_STEPS):
        residual = weights @ points[support]
        error = np.linalg.norm(residual)
        dot_products = points @ residual
        dot_products[support] = np.inf
        if error <= tolerance or error - dot_products.min() / error <= tolerance:
            break
        support = np.append(support, dot_products.argmin())
        weights = np.append(weights, 0.0)
        while (affine_weights := _solve_affine_weights(points[support])).min() < 0:
            # Move towards the unconstrained weights until one reaches zero, and drop that point.
            step_sizes = np.where(
                affine_weights < 0,
                weights / np.where(affine_weights < 0, weights - affine_weights, 1),
                np.inf,
            )
            weights = np.maximum(
                weights + step_sizes.min() * (affine_weights - weights), 0
            )
            support = np.delete(support, step_sizes.argmin())
            weights = np.delete(weights, step_sizes.argmin())
        weights = affine_weights
    return support, weights


def _solve_affine_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm affine combination (any sign, summing to 1).

    Directions start at the point with the smallest norm and are normalized to unit length, so a
    point of very large magnitude causes no loss of precision.
    """
    base_index = np.argmin(squared_norms(points))
    directions = np.delete(points, base_index, axis=0) - points[base_index]
    norms = np.sqrt(squared_norms(directions)).clip(min=np.finfo(float).tiny)
    other_weights = (
        np.linalg.lstsq(directions.T / norms, -points[base_index], rcond=None)[0]
        / norms
    )
    return np.insert(other_weights, base_index, 1 - other_weights.sum())
