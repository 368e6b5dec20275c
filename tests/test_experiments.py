"""Tests for A/A studies and splits: uniform, reproducible sampling and exact derived results."""

import logging
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tests.brute_force import Series, card_spend_series, store_revenue_series
from tests.compare import connect_duckdb, collect_sorted
from tests.warehouses import make_panel_tables, make_receipt
from tillroll.operators.replicates import ReplicateDesign
from tillroll.plans import experiments

SMALL_DESIGN = ReplicateDesign(seed=7, iterations=40, sizes=(2, 30))


@pytest.fixture(scope="module")
def panel(medium) -> Series:
    return store_revenue_series(medium)


@pytest.fixture(scope="module")
def replicates(spark, medium) -> dict[tuple[str, int], list]:
    rows_by_method_and_size = defaultdict(list)
    for row in (
        experiments.aa_replicate_differences(spark, medium)
        .orderBy("iteration")
        .collect()
    ):
        rows_by_method_and_size[row.method, row.k].append(row)
    return rows_by_method_and_size


def assert_exact_replicate(row, units: Series, method: str) -> None:
    assert row.group1 == sorted(row.group1) and row.group2 == sorted(row.group2)
    assert len(row.group1) == len(row.group2) == row.k
    assert len({*row.group1, *row.group2}) == 2 * row.k
    if method == "nearest":
        assert row.group2 == sorted(units.controls(row.group1))


def difference(row, units: Series):
    return pytest.approx(
        (units.mean(row.group1) - units.mean(row.group2)) / 100, abs=1e-7
    )


def assert_uniformly_sampled(groups: list[list], ids: list) -> None:
    counts = Counter(unit for group in groups for unit in group)
    expected = counts.total() / len(ids)
    assert all(abs(counts[unit] - expected) <= 5 * expected**0.5 for unit in ids)


def test_replicates_are_sampled_uniformly_and_matched_exactly(replicates, panel):
    assert set(replicates) == set(product(("random", "nearest"), (5, 20, 100)))
    for (method, _), rows in replicates.items():
        assert [row.iteration for row in rows] == list(range(1000))
        assert_uniformly_sampled([row.group1 for row in rows], panel.ids)
        if method == "random":
            assert_uniformly_sampled([row.group2 for row in rows], panel.ids)
        for row in rows:
            assert_exact_replicate(row, panel, method)
            assert row.diff == difference(row, panel)


def test_aa_study_writes_replicate_summary_and_histogram(
    spark, medium, replicates, panel, tmp_path
):
    summary = experiments.store_aa_study(spark, medium, output=tmp_path).collect()
    histogram = collect_sorted(spark.read.parquet(str(tmp_path / "histogram")))
    assert histogram == collect_sorted(
        experiments.aa_difference_histogram(spark, medium)
    )
    assert len(summary) == len(replicates)
    between_store_std = panel.values.mean(axis=1).std(ddof=1) / 100
    for method, k, n_stores, mean, std in summary:
        diffs = [row.diff for row in replicates[method, k]]
        assert n_stores == len(panel.ids)
        assert (mean, std) == pytest.approx((np.mean(diffs), np.std(diffs)))

        densities, edges = np.histogram(diffs, 50, density=True)
        lo, hi, _, density = zip(
            *(row[3:] for row in histogram if row[:2] == (method, k))
        )
        np.testing.assert_allclose(
            [lo, hi, density], [edges[:-1], edges[1:], densities], atol=1e-9
        )

        std_error = between_store_std * (2 / k) ** 0.5
        if method == "random":
            assert (
                std == pytest.approx(std_error, rel=0.15)
                and abs(mean) < 0.15 * std_error
            )
        else:
            assert std < std_error


def test_aa_study_reports_excluded_stores_and_group_sizes(
    spark, warehouse, tmp_path, caplog
):
    data_dir = warehouse(
        **make_panel_tables({1: [1], 2: [1], 3: [1], 4: [1], 5: [1, None]})
    )
    with caplog.at_level(logging.WARNING):
        summary = experiments.store_aa_study(
            spark, data_dir, design=SMALL_DESIGN, output=tmp_path
        )
    assert collect_sorted(summary) == [("nearest", 2, 4, 0, 0), ("random", 2, 4, 0, 0)]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "left_out"))) == [
        (5, [10, 12, 14, 16, 18])
    ]
    assert "size 30" in caplog.text and "null week" in caplog.text


@pytest.mark.parametrize(
    "mistake",
    [
        {"methods": ("random", "best")},
        {"methods": ()},
        {"sizes": (0,)},
        {"iterations": 0},
    ],
)
def test_invalid_design_raises(mistake):
    with pytest.raises(ValueError):
        ReplicateDesign(**{"seed": 1, "iterations": 1, "sizes": (1,)} | mistake)


def test_group_tables_are_consistent_with_replicates(spark, medium, replicates, panel):
    assert collect_sorted(experiments.random_store_groups(spark, medium)) == [
        (k, row.iteration, arm, slot, store)
        for k in (5, 20, 100)
        for row in replicates["random", k]
        for arm, group in enumerate((row.group1, row.group2), 1)
        for slot, store in enumerate(group, 1)
    ]
    pairs = [
        (k, row.iteration, slot, *pair)
        for k in (5, 20, 100)
        for row in replicates["nearest", k]
        for slot, pair in enumerate(zip(row.group1, panel.controls(row.group1)), 1)
    ]
    matched = collect_sorted(experiments.nearest_store_groups(spark, medium))
    assert [row[:5] for row in matched] == pairs
    distances = [panel.distance(*pair[3:]) / 100 for pair in pairs]
    np.testing.assert_allclose([row[5] for row in matched], distances)
    assert collect_sorted(experiments.store_samples(spark, medium)) == [
        (*p[:2], p[3]) for p in pairs
    ]


def test_sampling_depends_on_seed_not_row_order_or_partitioning(
    spark, medium, warehouse, settings
):
    baseline = collect_sorted(
        experiments.random_store_groups(spark, medium, design=SMALL_DESIGN)
    )
    connection = connect_duckdb(medium)
    shuffled_dir = warehouse(
        receipts=connection.sql("FROM receipts ORDER BY hash(txn_id)").to_arrow_table(),
        stores=connection.sql("FROM stores ORDER BY store_id DESC").to_arrow_table(),
    )
    settings("spark.sql.shuffle.partitions", "5")
    settings("spark.sql.adaptive.enabled", "false")
    assert (
        collect_sorted(
            experiments.random_store_groups(spark, shuffled_dir, design=SMALL_DESIGN)
        )
        == baseline
    )
    reseeded = ReplicateDesign(
        SMALL_DESIGN.seed + 1, SMALL_DESIGN.iterations, SMALL_DESIGN.sizes
    )
    assert (
        collect_sorted(experiments.random_store_groups(spark, medium, design=reseeded))
        != baseline
    )


def test_holdout_study_matches_on_fit_weeks_only(spark, awkward):
    stores = store_revenue_series(awkward)
    fit = stores.weeks(slice(5))
    holdout = stores.weeks(slice(5, None))
    actual = experiments.aa_holdout_study(spark, awkward, design=SMALL_DESIGN).collect()
    assert len(actual) == 80
    for row in actual:
        assert_exact_replicate(row, fit, "nearest")
        assert (row.diff_fit, row.diff_holdout) == (
            difference(row, fit),
            difference(row, holdout),
        )


def test_power_is_share_of_lifted_holdout_differences_above_threshold(
    spark, medium, panel
):
    curve = collect_sorted(
        experiments.aa_power_curve(spark, medium, design=SMALL_DESIGN, lifts=[0, 0.3])
    )
    assert [row[:3] for row in curve] == list(
        product(("nearest", "random"), (2, 30), (0, 0.3))
    )
    replicates = experiments.aa_holdout_study(
        spark, medium, design=SMALL_DESIGN
    ).collect()
    holdout_means = dict(zip(panel.ids, panel.values[:, 5:].mean(axis=1) / 100))
    for _, k, lift, *actual in curve[:4]:
        groups = [(row.group1, row.group2) for row in replicates if row.k == k]
        treatment, control = np.vectorize(holdout_means.get)(groups).mean(axis=2).T
        threshold = np.quantile(abs(treatment - control), 0.95)
        power = np.mean(abs(treatment * (1 + lift) - control) > threshold)
        assert actual == pytest.approx([lift * treatment.mean(), threshold, power])


def test_per_area_study_matches_standalone_study(spark, warehouse, tmp_path):
    tables = make_panel_tables({store: [store**2, 3] for store in range(1, 16)})
    areas = [("D", 77), ("D", 50), ("D", 77), ("D", 50), ("S", None)]
    tables["stores"] = [
        (s, areas[s % 5][0], "South", areas[s % 5][1]) for s in range(1, 16)
    ]
    data_dir = warehouse(**tables)
    by_area = collect_sorted(
        experiments.aa_study_by_area(spark, data_dir, design=SMALL_DESIGN)
    )
    assert [row[:2] for row in by_area] == [("D", 50)] * 2 + [("D", 77)] * 2
    standalone_df = experiments.export_aa_summary(
        spark, data_dir, design=SMALL_DESIGN, output=tmp_path / "json"
    )
    assert [row[2:] for row in by_area[2:]] == [
        pytest.approx(row) for row in collect_sorted(standalone_df)
    ]
    assert len(list((tmp_path / "json").glob("part-*.json"))) == 1


def test_customer_aa_study_matches_brute_force(spark, awkward):
    cards = card_spend_series(awkward)
    actual = experiments.customer_aa_study(
        spark, awkward, design=ReplicateDesign(7, 40, (2, 8))
    ).collect()
    assert len(actual) == 160
    for row in actual:
        assert_exact_replicate(row, cards, row.method)
        assert row.diff == difference(row, cards)


def test_false_positive_rate_matches_exhaustive_enumeration(spark, warehouse):
    spend = np.array([1, 2, 2, 3, 5, 8, 9, 13, 40, 41])
    receipts = [
        make_receipt(1, "2020-03-01", 1, f"card {i}", int(amount))
        for i, amount in enumerate(spend)
    ]
    false_positives = 0
    for split in range(2 ** len(spend)):
        mask = (split >> np.arange(len(spend))) % 2 == 1
        a, b = spend[mask], spend[~mask]
        if min(len(a), len(b)) >= 2:
            std_error = np.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
            false_positives += abs(a.mean() - b.mean()) > 1.96 * std_error
    result_df = experiments.aa_false_positive_rate(
        spark, warehouse(receipts=receipts), splits=20000
    )
    expected_rate = pytest.approx(false_positives / 2 ** len(spend), abs=0.006)
    assert collect_sorted(result_df) == [
        ("spend", 10, expected_rate),
        ("visits", 10, 0),
    ]


def test_stratified_split_is_balanced_within_each_favourite_store(spark, awkward):
    favourite_stores = connect_duckdb(awkward).sql("""
        SELECT card_no, store_id
        FROM receipts
        WHERE year(txn_date) = 2019 AND card_no <> '' AND txn_id + store_id IS NOT NULL
        GROUP BY card_no, store_id
        QUALIFY row_number() OVER (PARTITION BY card_no ORDER BY count(*) DESC, store_id) = 1
        """)
    actual = collect_sorted(experiments.stratified_customer_split(spark, awkward))
    assert [row[:2] for row in actual] == sorted(favourite_stores.fetchall())
    arm_sizes = Counter(row[1:] for row in actual)
    assert {arm_sizes[store, 1] - arm_sizes[store, 2] for store, _ in arm_sizes} == {
        -1,
        0,
        1,
    }
    assert sum(arm == 1 for *_, arm in actual[:400]) == pytest.approx(200, abs=40)


def test_samples_twenty_cards_per_store_regardless_of_visit_count(
    spark, awkward, warehouse
):
    pairs = connect_duckdb(awkward).sql("""
        SELECT DISTINCT store_id, card_no FROM receipts
        WHERE year(txn_date) = 2019 AND card_no <> '' AND store_id IS NOT NULL
        """)
    population = set(pairs.fetchall())
    cards_per_store = Counter(store for store, _ in population)
    actual = collect_sorted(experiments.customer_sample_per_store(spark, awkward))
    assert [(store, slot, n) for store, slot, _, n in actual] == [
        (store, slot + 1, n)
        for store, n in sorted(cards_per_store.items())
        for slot in range(min(20, n))
    ]
    assert len(population & {(store, card) for store, _, card, _ in actual}) == len(
        actual
    )

    single_visit_dir = warehouse(
        receipts=[make_receipt(1, "2019-01-01", *pair, 1) for pair in population]
    )
    assert (
        collect_sorted(experiments.customer_sample_per_store(spark, single_visit_dir))
        == actual
    )
