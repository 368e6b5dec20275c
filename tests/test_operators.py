"""Test operators against brute-force references, with low limits to exercise large-data paths."""

from collections import Counter
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, expr, lit

from tests.brute_force import Series, assert_good_clustering
from tests.compare import collect_sorted
from tillroll.functions.chance import seeded_hash
from tillroll.operators import cells, mixing, neighbours
from tillroll.operators.clustering import k_means
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import find_frequent_pairs, collect_group_items
from tillroll.operators.histogram import density_histogram
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.operators.matching import match_nearest
from tillroll.operators.mixing import fit_convex_weights
from tillroll.operators.neighbours import (
    compute_pairwise_distances,
    find_neighbours_by_cell,
    find_nearest_neighbours,
    explode_neighbours,
)
from tillroll.operators.ordering import add_row_positions
from tillroll.operators.pairing import pair_nearest_units
from tillroll.operators.quantiles import add_quantile_scores
from tillroll.operators.resampling import (
    BERNOULLI_PMF,
    POISSON_PMF,
    compute_resampled_sums,
)
from tillroll.operators.sampling import draw_positions, assign_stratified_arms
from tillroll.operators.units import index_units


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_series_with_ties(
    n: int, length: int = 3, seed: int = 0
) -> dict[int, list[int]]:
    """Generate series with many tied distances: a third are identical and one is an outlier."""
    values = np.random.default_rng(seed).integers(0, 12, size=(n, length))
    values[::3] = 5
    values[1] = 10**7
    return dict(enumerate(values.tolist()))


def make_units(spark, series: dict, get_area=lambda unit: 0):
    rows = [
        (unit, get_area(unit), list(map(float, values)))
        for unit, values in series.items()
    ]
    df = spark.createDataFrame(rows, "id bigint, area int, series array<double>")
    return index_units(
        df, "id", by=["area"] if len(set(map(get_area, series))) > 1 else []
    )


def test_rows_are_numbered_across_partitions(spark):
    numbered_df, count = add_row_positions(spark.range(0, 500, 1, 3), desc("id"))
    assert count == 500 and collect_sorted(numbered_df) == [
        (n, 499 - n) for n in range(500)
    ]


def test_index_units_rejects_series_with_nulls(spark):
    df = spark.createDataFrame([(4, [1.0, None])], "id bigint, series array<double>")
    with pytest.raises(Exception, match="the series of id 4 has a gap"):
        index_units(df, "id")


@pytest.mark.parametrize("values", [[7], [1] * 6 + [2, 3, 3, 9], list(range(23))])
def test_quantile_scores_count_strictly_lower_rows(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    scored_df = add_quantile_scores(df, {"up": col("value"), "down": -col("value")}, 5)

    def expected_score(n_lower: int) -> int:
        return 1 + 5 * n_lower // len(values)

    assert collect_sorted(scored_df) == [
        (
            value,
            expected_score(sum(v < value for v in values)),
            expected_score(sum(v > value for v in values)),
        )
        for value in values
    ]


def test_histogram_includes_last_edge_and_widens_constant_range(spark):
    rows = [("a", x) for x in (-2.0, 0.0, 0.0, 2.0, None)] + [(None, 2.0)] * 2
    df = spark.createDataFrame(rows, "s string, x double")
    assert collect_sorted(density_histogram(df, ["s"], "x", 2)) == [
        (None, 0, 1.5, 2, 0, 0),
        (None, 1, 2, 2.5, 2, 2),
        ("a", 0, -2, 0, 1, 0.125),
        ("a", 1, 0, 2, 3, 0.375),
    ]


def test_histogram_assigns_decimals_on_bin_edge_to_upper_bin(spark):
    rows = [(1, Decimal(cents) / 100) for cents in range(7, 358, 7)]
    df = spark.createDataFrame(rows, "s int, x decimal(18,2)")
    counts = collect_sorted(density_histogram(df, ["s"], "x", 50).select("bin", "n"))
    assert counts == list(enumerate([1] * 49 + [2]))


@pytest.mark.parametrize(("pool_size", "size"), [(4, 2), (60, 60), (10**12, 3)])
def test_draws_are_distinct_and_uniform_per_slot(spark, pool_size, size):
    df = spark.range(6000).withColumns({"pool": lit(100), "pool_size": lit(pool_size)})
    drawn_df = draw_positions(df, lit(size), seeded_hash(1, "id"))
    offsets = np.array([row.drawn for row in drawn_df.collect()]) - 100
    assert all(len(set(draw)) == size for draw in offsets)
    for slot in (0, -1):
        quartile_counts = np.bincount(offsets[:, slot] * 4 // pool_size)
        assert quartile_counts == pytest.approx([1500] * 4, abs=150)


def test_split_is_balanced_when_stratum_spans_partitions(spark):
    units_df = spark.range(901).withColumn(
        "stratum", expr("IF(id % 3 = 0, 0, id % 50)")
    )
    arm_sizes = Counter(
        row[1:]
        for row in collect_sorted(assign_stratified_arms(units_df, "id", "stratum", 1))
    )
    assert arm_sizes.total() == 901
    assert all(
        abs(arm_sizes[stratum, 1] - arm_sizes[stratum, 2]) <= 1 for stratum in range(50)
    )


@pytest.mark.parametrize(("depth", "cell_size"), [(4, 2048), (4, 20), (45, 20)])
def test_neighbours_are_exact_with_ties_duplicates_and_outlier(
    spark, monkeypatch, depth, cell_size
):
    monkeypatch.setattr(cells, "LEVELS_PER_PASS", 3)
    series = make_series_with_ties(600)
    result_df = find_nearest_neighbours(
        make_units(spark, series), depth, cell_size=cell_size
    )
    reference = Series(series)
    assert collect_sorted(result_df.drop("squares")) == [
        (unit, reference.neighbours(unit, depth)) for unit in series
    ]


def test_neighbours_are_exact_for_large_values_with_small_differences(spark):
    series = {
        unit: [10**12 + v for v in values]
        for unit, values in make_series_with_ties(90).items()
    }
    reference = Series(series)
    result_df = find_nearest_neighbours(make_units(spark, series), 3).drop("squares")
    assert collect_sorted(result_df) == [
        (unit, reference.neighbours(unit, 3)) for unit in series
    ]


def test_small_query_set_gets_exact_neighbours_with_one_probe_row_per_query(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SEEKER_BLOCK_BYTES", 5000)
    probe_counts = []
    original_probe = neighbours._probe_cells
    monkeypatch.setattr(
        neighbours,
        "_probe_cells",
        lambda *args: probe_counts.append(args[0].count()) or original_probe(*args),
    )
    series = make_series_with_ties(1000, length=12)
    queries_df = spark.range(0, 1000, 20).toDF("position")
    result_df = find_nearest_neighbours(
        make_units(spark, series), 6, of=queries_df, cell_size=16
    ).drop("squares")
    reference = Series(series)
    assert collect_sorted(result_df) == [
        (unit, reference.neighbours(unit, 6)) for unit in range(0, 1000, 20)
    ]
    assert probe_counts == [50]


def test_neighbours_are_restricted_to_same_pool(spark):
    series = make_series_with_ties(200)

    def get_area(unit: int) -> int | None:
        return None if unit == 0 else min(unit % 20, 2)

    expected = []
    for pool in (0, 1, 2):
        reference = Series(
            {unit: values for unit, values in series.items() if get_area(unit) == pool}
        )
        for unit in reference.ids:
            ranked = enumerate(reference.neighbours(unit, 12), 1)
            expected += [
                (unit, rank, other, reference.distance(unit, other))
                for rank, other in ranked
            ]
    units = make_units(spark, series, get_area)
    result_df = explode_neighbours(
        find_nearest_neighbours(units, 12, cell_size=30), units
    )
    assert collect_sorted(result_df) == sorted(expected)


def test_reduced_search_radius_keeps_high_recall(spark):
    rng = np.random.default_rng(3)
    spend = rng.lognormal(9, 0.6, size=(5000, 12)) * rng.lognormal(
        0, 0.5, size=(5000, 1)
    )
    series = dict(enumerate(spend.astype(int).tolist()))
    reference = Series(series)
    units = make_units(spark, series)
    actual = collect_sorted(
        explode_neighbours(
            find_neighbours_by_cell(units, 5, reach=0.5, cell_size=100), units
        )
    )
    kth_distances = np.sqrt(np.sort(reference.squares, axis=1)[:, 5])
    assert len(actual) == 25000
    assert all(
        distance == reference.distance(unit, other)
        for unit, _, other, distance in actual
    )
    assert (
        np.mean([distance <= kth_distances[unit] for unit, _, _, distance in actual])
        > 0.95
    )


def test_pairwise_distances_include_each_pair_once(spark):
    series = make_series_with_ties(50)
    reference = Series(series)
    expected = [(a, b, reference.distance(a, b)) for a, b in combinations(series, 2)]
    assert (
        collect_sorted(compute_pairwise_distances(make_units(spark, series), block=7))
        == expected
    )


def test_matching_is_exact_when_neighbour_shortlist_is_exhausted(spark):
    series = make_series_with_ties(60)
    rng = np.random.default_rng(1)
    sizes = (1, 2, 9, 30, 45, 60)
    groups = [sorted(rng.choice(60, size, replace=False).tolist()) for size in sizes]
    df = spark.createDataFrame(list(enumerate(groups)), "id int, members array<bigint>")
    matched_df = match_nearest(df, make_units(spark, series), largest=60, short_list=3)
    reference = Series(series)
    assert collect_sorted(matched_df) == [
        (i, group, reference.controls(group)) for i, group in enumerate(groups)
    ]


@pytest.mark.parametrize("cell_size", [2048, 40])
def test_pairing_matches_greedy_reference(spark, cell_size):
    series = make_series_with_ties(151)
    assert (
        dict(collect_sorted(pair_nearest_units(make_units(spark, series), cell_size)))
        == Series(series).twins()
    )


@pytest.mark.parametrize(("min_shared", "n_wide"), [(1, 1), (3, 2), (3, 6)])
def test_pair_counts_are_exact_with_wide_groups(spark, min_shared, n_wide):
    rng = np.random.default_rng(2)
    sizes = [35] * n_wide + [1, 2, 3, 4] * 30
    groups = [sorted(rng.choice(40, size, replace=False).tolist()) for size in sizes]
    rows = [(group_id, item) for group_id, group in enumerate(groups) for item in group]
    df = spark.createDataFrame(
        rows + rows[:50] + [(None, 1), (1, None)], "g bigint, i bigint"
    )
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    grouped_df = collect_group_items(df, "g", "i", piece_size=8)
    assert grouped_df.count() == len(groups)
    assert collect_sorted(find_frequent_pairs(grouped_df, min_shared)) == [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in sorted(pair_counts.items())
        if count >= min_shared
    ]


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = np.random.default_rng(6)
    baskets = [
        sorted(rng.choice(9, size % 10, replace=False).tolist()) for size in range(40)
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 10)
        for items in combinations(basket, size)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<bigint>")
    expected = sorted((list(items), n) for items, n in counts.items() if n >= 11)
    assert max(len(items) for items, _ in expected) >= 4
    assert collect_sorted(find_frequent_itemsets(df, 11)) == expected


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = np.random.default_rng(4).permutation(100).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 151)),
        (3, 5),
        (5, 3),
    ]
    result_df = connected_components(
        spark.range(152).toDF("node"),
        spark.createDataFrame(edges, "a bigint, b bigint"),
    )
    assert collect_sorted(result_df) == list(enumerate([0] * 100 + [100] * 51 + [151]))


@pytest.mark.parametrize(
    ("chances", "mean", "variance"), [(BERNOULLI_PMF, 0.5, 0.25), (POISSON_PMF, 1, 1)]
)
def test_resampled_sums_have_expected_moments_for_any_partitioning(
    spark, chances, mean, variance
):
    def collect_sums(n_partitions: int) -> list[tuple]:
        df = spark.range(0, 3000, 1, n_partitions).withColumn(
            "g", expr("nullif(id % 2, 0)")
        )
        return collect_sorted(
            compute_resampled_sums(
                df, ["g"], {"n": lit(1)}, seeded_hash(1, "id"), chances, 1001
            )
        )

    actual = collect_sums(1)
    assert [row[:2] for row in actual] == [
        (g, n) for g in (None, 1) for n in range(1001)
    ]
    totals = np.array([row[2] for row in actual])
    assert totals.mean() == pytest.approx(1500 * mean, rel=0.005)
    assert totals.var() == pytest.approx(1500 * variance, rel=0.15)
    assert collect_sums(7) == actual


def test_k_means_handles_outliers_for_any_partitioning(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 4)) + 4 * np.eye(4)[rng.integers(3, size=3000)]
    points[17] = 900
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id int, vector array<double>"
    )
    actual = np.array(collect_sorted(k_means(df, "id", 4, seed=1)))
    assert_good_clustering(points, actual[:, 1].astype(int), actual[:, 2], 4)
    repartitioned = collect_sorted(k_means(df.repartition(3), "id", 4, seed=1))
    np.testing.assert_allclose(repartitioned, actual, atol=1e-9)


def test_k_means_raises_when_not_converged(spark):
    points = np.random.default_rng(5).normal(size=(500, 6)).tolist()
    df = spark.createDataFrame(list(enumerate(points)), "id int, vector array<double>")
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        k_means(df, "id", 8, seed=1, max_passes=1)


def test_k_means_handles_fewer_distinct_points_than_clusters(spark):
    df = spark.range(3).withColumn("vector", array(lit(0.1), lit(0.7)))
    assert collect_sorted(k_means(df, "id", 4, seed=1)) == [
        (n, 0, pytest.approx(0)) for n in range(3)
    ]


def test_convex_fit_uses_donors_outside_initial_shortlist(spark):
    nearby_series = [[10.0 + step, 10.0 + step] for step in range(20)]
    series = [*nearby_series, [-90.0, 100.0], [100.0, -90.0]]
    targets = {1: [0.0, 0.0], 2: [8.0, 7.0]}
    donors_df = spark.createDataFrame(
        [
            (problem, *donor, targets[problem])
            for problem in targets
            for donor in enumerate(series)
        ],
        "problem bigint, donor bigint, series array<double>, target array<double>",
    )
    actual = np.array(
        collect_sorted(fit_convex_weights(donors_df, shortlist=2))
    ).reshape(2, len(series), 4)
    np.testing.assert_allclose(actual[:, :, 2] @ series, [[5, 5], [8, 7]], atol=1e-6)
    np.testing.assert_allclose(actual[:, 0, 3], [50**0.5, 0], atol=1e-6)


def test_convex_fit_raises_when_optimality_cannot_be_verified(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STEPS", 0)
    donors_df = spark.createDataFrame(
        [(1, 1, [5.0, 5.0]), (2, 1, [9.0, 0.0]), (2, 2, [0.0, 9.0])],
        "problem bigint, donor bigint, series array<double>",
    ).withColumn("target", lit([5.0, 5.0]))
    with pytest.raises(RuntimeError, match="mix 2 may be"):
        fit_convex_weights(donors_df)


def test_outlier_donor_does_not_increase_convex_fit_error(spark):
    rng = np.random.default_rng(7)
    series = rng.lognormal(10, 0.6, (80, 12, 10))
    targets = rng.lognormal(10, 0.5, (80, 10))
    series[:, 0] *= 1e8
    donors_df = spark.createDataFrame(
        [
            (p, d, series[p, d].tolist(), targets[p].tolist())
            for p, d in np.ndindex(80, 12)
        ],
        "problem bigint, donor bigint, series array<double>, target array<double>",
    )
    errors_with_outlier, errors_without_outlier = (
        np.array(
            collect_sorted(fit_convex_weights(df).select("problem", "error").distinct())
        )[:, 1]
        for df in (donors_df, donors_df.filter("donor > 0"))
    )
    assert all(
        errors_with_outlier
        <= errors_without_outlier + 1e-4 * np.linalg.norm(targets, axis=1)
    )
