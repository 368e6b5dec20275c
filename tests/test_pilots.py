"""Tests for pilot jobs on handcrafted data, and for pilot jobs that have no SQL equivalent."""

from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tests.brute_force import store_revenue_series
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted
from tests.warehouses import make_panel_tables, make_receipt
from tillroll.plans import pilots
from tillroll.plans.stores.sql import PANEL_STORES

SIX_STORES = {1: [10], 2: [13], 3: [12], 4: [7], 5: [19], 6: [40]}


def test_controls_are_matched_in_store_id_order_until_pool_is_exhausted(
    spark, warehouse
):
    pilot_stores = [(1, 2), (1, 1), (1, 1), (1, 99), (2, 1), (2, 2), (2, 3), (2, 6)]
    data_dir = warehouse(**make_panel_tables(SIX_STORES), pilot_stores=pilot_stores)

    def expected_distance(weekly_diff: int):
        return pytest.approx(weekly_diff * 10**0.5)

    assert collect_sorted(pilots.pilot_matched_controls(spark, data_dir)) == [
        (1, 1, 3, expected_distance(2)),
        (1, 2, 4, expected_distance(6)),
        (2, 1, 4, expected_distance(3)),
        (2, 2, 5, expected_distance(6)),
        (2, 3, None, None),
        (2, 6, None, None),
    ]


def test_pool_difference_uses_mean_of_weekly_means(spark, warehouse):
    tables = make_panel_tables({1: [10, None], 2: [20, 40], 3: [None]})
    data_dir = warehouse(**tables, pilot_stores=[(1, 1), (1, 2), (2, 1), (3, 3)])
    assert collect_sorted(pilots.pilot_pool_difference(spark, data_dir)) == [
        (1, 2, 0, 27.5, None, None),
        (2, 1, 1, 10, 30, -20),
    ]


def test_control_pool_flags_store_only_when_pilot_periods_overlap(spark, warehouse):
    periods = {
        1: ("2020-05-04", "2020-05-10"),
        2: ("2020-05-10", None),
        3: ("2020-05-11", "2020-05-12"),
        4: ("2020-05-09", "2020-05-05"),
        5: (None, "2020-05-30"),
    }
    data_dir = warehouse(
        **make_panel_tables({1: [1], 2: [1]}),
        pilots=[(pilot, "", *dates) for pilot, dates in periods.items()],
        pilot_stores=[(1, 1), (4, 2), (5, 2), (99, 2)],
    )
    pools = collect_sorted(pilots.pilot_control_pool(spark, data_dir))
    assert [row[:2] for row in pools] == [
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 1),
        (3, 2),
        (4, 1),
        (5, 1),
    ]
    assert [row[:2] for row in pools if row[2]] == [(2, 1)]


def test_p_value_matches_exact_permutation_test_including_ties(spark, warehouse):
    pilot_revenue = {
        1: "0.30",
        2: "0.10",
        3: "0.20",
        4: "0.20",
        5: "0.10",
        6: None,
        7: "0.30",
    }
    tables = make_panel_tables({store: ["0.70"] for store in pilot_revenue})
    tables["receipts"] += [
        make_receipt(1, "2020-05-05", store, None, x)
        for store, x in pilot_revenue.items()
    ]
    pilot_period = ("2020-05-04", "2020-05-06")
    data_dir = warehouse(
        **tables,
        pilots=[(1, "", *pilot_period), (2, "", *pilot_period), (3, "", None, None)],
        pilot_stores=[(1, 1), (1, 3), (3, 1)] + [(2, store) for store in pilot_revenue],
    )
    cents = [round(100 * float(amount or 0)) for amount in pilot_revenue.values()]
    contrasts = [
        abs(7 * sum(group) - 2 * sum(cents)) for group in combinations(cents, 2)
    ]
    exact_p_value = np.mean(np.array(contrasts) >= 7 * 50 - 2 * sum(cents))
    assert collect_sorted(
        pilots.pilot_randomization_test(spark, data_dir, draws=4000)
    ) == [
        (1, 2, pytest.approx((0.25 - 0.14) / 3), pytest.approx(exact_p_value, abs=0.03))
    ]


def test_observed_statistic_compares_test_stores_with_rest_of_panel(spark, awkward):
    query = f"""
        WITH changes AS (
            SELECT pilot_id, (pilot_id, store_id) IN (FROM pilot_stores) AS is_test,
                coalesce(sum(revenue) FILTER (txn_date BETWEEN start_date AND end_date), 0)
                    / (end_date - start_date + 1)
                - sum(revenue) FILTER (txn_date BETWEEN '2020-02-24' AND '2020-05-02') / 69
                    AS change
            FROM (FROM receipts WHERE store_id IN ({PANEL_STORES}))
            JOIN pilots ON start_date <= end_date
            GROUP BY pilot_id, store_id, start_date, end_date
        )
        SELECT pilot_id, count(*) FILTER (is_test) AS n_test,
            avg(change) FILTER (is_test) - avg(change) FILTER (NOT is_test) AS observed
        FROM changes GROUP BY pilot_id HAVING observed IS NOT NULL
    """
    result_df = pilots.pilot_randomization_test(spark, awkward, draws=10).drop(
        "p_value"
    )
    assert assert_matches_sql(result_df, awkward, query) > 0


def test_synthetic_control_is_optimal_convex_combination(spark, awkward):
    panel = store_revenue_series(awkward)
    pilot_stores = connect_duckdb(awkward).sql(
        "SELECT pilot_id, list(store_id) FROM pilot_stores GROUP BY ALL"
    )
    test_stores = {
        pilot: set(stores) & set(panel.ids) for pilot, stores in pilot_stores.fetchall()
    }
    rows_by_pilot = defaultdict(list)
    for pilot, *row in collect_sorted(pilots.pilot_synthetic_control(spark, awkward)):
        rows_by_pilot[pilot].append(row)
    assert set(rows_by_pilot) == {
        pilot for pilot, stores in test_stores.items() if stores
    }

    for pilot, donor_rows in rows_by_pilot.items():
        pool, weights, errors = map(list, zip(*donor_rows))
        assert pool == sorted(set(panel.ids) - test_stores[pilot])
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        target = (
            panel.values[[panel.row[store] for store in test_stores[pilot]]].mean(
                axis=0
            )
            / 100
        )
        offsets = panel.values[[panel.row[store] for store in pool]] / 100 - target
        residual = np.array(weights) @ offsets
        residual_norm = np.linalg.norm(residual)
        assert errors == [pytest.approx(residual_norm / 10**0.5, abs=1e-6)] * len(pool)
        # Every donor projects at least this far along the residual, so no convex fit can be closer.
        lower_bound = max(0, (offsets @ residual).min() / max(residual_norm, 1e-12))
        assert residual_norm - lower_bound <= 1e-3 * np.linalg.norm(target)


def test_match_balance_has_null_means_when_control_pool_is_empty(spark, warehouse):
    tables = make_panel_tables({1: [10, 20], 2: [12, 22], 3: [40, 60]})
    pilot_stores = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3), (4, 99)]
    balance = collect_sorted(
        pilots.pilot_match_balance(
            spark, warehouse(**tables, pilot_stores=pilot_stores)
        )
    )
    assert len(balance) == 30
    assert [row for row in balance if row[1] in (9, 18)] == [
        (1, 9, 10, 12, 26),
        (1, 18, 20, 22, 41),
        (2, 9, 11, 40, 40),
        (2, 18, 21, 60, 60),
        (3, 9, pytest.approx(62 / 3), None, None),
        (3, 18, 34, None, None),
    ]


def test_effect_is_mean_daily_difference_in_differences_over_pairs(spark, warehouse):
    # Pre-pilot revenue per calendar day for the five stores is 10, 20, 100, 130 and 1,000.
    tables = make_panel_tables({1: [69], 2: [138], 3: [690], 4: [897], 5: [6900]})
    pilot_sales = [
        (1, 4, 30),
        (1, 5, 30),
        (1, 6, 999),
        (2, 5, 50),
        (3, 4, 200),
        (4, 4, None),
    ]
    tables["receipts"] += [
        make_receipt(1, f"2020-05-0{day}", store, None, x)
        for store, day, x in pilot_sales
    ]
    pilot_period = ("2020-05-04", "2020-05-05")
    data_dir = warehouse(
        **tables,
        pilots=[
            (1, "", *pilot_period),
            (2, "", *pilot_period),
            (3, "", "2020-05-04", None),
        ],
        pilot_stores=[(1, 1), (1, 3), (2, 1), (2, 3), (2, 4), (2, 5), (3, 1)],
    )
    assert collect_sorted(pilots.pilot_effect(spark, data_dir)) == [
        (1, 2, pytest.approx((15 + 130) / 2), pytest.approx((130 - 15) / 2)),
        (2, 1, pytest.approx(15), None),
    ]


def test_spillover_risk_excludes_till_cards_and_blank_cards(spark, warehouse):
    tables = make_panel_tables({1: [1000], 2: [1000]})
    stores_by_card = {
        "both": [1, 2, 2],
        "control": [2],
        "test": [1],
        " ": [1, 2],
        "till": range(1, 12),
    }
    stores_by_card["other till"] = range(2, 13)
    visits = [
        (store, card) for card, stores in stores_by_card.items() for store in stores
    ]
    tables["receipts"] += [make_receipt(1, "2020-03-02", *visit, 1) for visit in visits]
    data_dir = warehouse(**tables, pilot_stores=[(7, 1)])
    assert collect_sorted(pilots.pilot_spillover_risk(spark, data_dir)) == [
        (7, 1, 2, 2, 1, 2, 0.5)
    ]


def test_uplift_is_detected_only_in_band_with_true_effect(spark, warehouse):
    # Pilot 1 raises spend on frequent cards by 50% and pilot 2 has no effect. Store 3 is in an
    # open-ended pilot that triples its revenue, so only store 4 is an eligible control.
    rng = np.random.default_rng(0)
    receipts = [make_receipt(1, "2020-05-05", 1, "newcomer", 500)]
    for store, visits, card_index in product((1, 2, 3, 4), (1, 2, 4), range(300)):
        card = f"card {store}-{visits}-{card_index}"
        amount = int(rng.integers(50, 150))
        multiplier = 3 if store == 3 else 1.5 if (store, visits) == (1, 4) else 1
        spend = round(visits * amount * multiplier * rng.normal(1, 0.3))
        receipts += [make_receipt(1, "2020-04-01", store, card, amount)] * visits
        receipts.append(make_receipt(1, "2020-05-05", store, card, spend))
    pilot_period = ("2020-05-04", "2020-05-17")
    data_dir = warehouse(
        receipts=receipts,
        pilots=[
            (1, "", *pilot_period),
            (2, "", *pilot_period),
            (3, "", "2020-05-01", None),
        ],
        pilot_stores=[(1, 1), (1, 1), (2, 2), (3, 3)],
    )
    actual = pilots.pilot_customer_uplift(spark, data_dir).collect()
    assert len(actual) == 1800
    for row in actual:
        true_uplift = (
            0.5 * row.expected_spend if (row.pilot_id, row.band) == (1, 3) else 0
        )
        assert (
            abs(row.uplift - true_uplift)
            < 3 * row.uplift_error
            < 0.12 * row.expected_spend
        )
        assert row.pilot_id == 1 or abs(row.uplift) < row.uplift_error
