"""Tests for the store jobs: hand-written cases and checks for jobs with no SQL equivalent."""

from datetime import timedelta

import pytest

from tests.brute_force import assert_good_clustering, store_revenue_series
from tests.compare import connect_duckdb, collect_sorted
from tests.warehouses import STORES, STUDY_WEEK_STARTS, make_panel_tables, make_receipt
from tillroll.plans import stores
from tillroll.plans.stores.panel import Scope


def test_panel_requires_format_area_and_all_weeks_through_last_saturday(
    spark, warehouse
):
    weeks_by_store = {
        3: STUDY_WEEK_STARTS,
        4: STUDY_WEEK_STARTS,
        5: STUDY_WEEK_STARTS[:9],
    }
    receipts = [
        make_receipt(1, day, store, None, 10)
        for store, days in weeks_by_store.items()
        for day in days
    ]
    receipts += [make_receipt(2, "2020-05-03", store, None, 99) for store in (3, 5)]
    warehouse_dir = warehouse(receipts=receipts, stores=STORES)
    assert collect_sorted(stores.store_week_panel(spark, warehouse_dir)) == [
        (3, week, 10) for week in range(9, 19)
    ]
    assert collect_sorted(
        stores.store_week_coverage(spark, warehouse_dir).filter("store_id > 2")
    ) == [
        (3, 10, [], "eligible"),
        (4, 10, [], "other_area"),
        (5, 9, [18], "missing_weeks"),
    ]
    assert collect_sorted(
        stores.panel_stores(spark, warehouse_dir, scope=Scope(weeks=9))
    ) == [(5,)]


def test_null_weeks_are_preserved_and_exclude_store_from_sampling(spark, warehouse):
    warehouse_dir = warehouse(
        **make_panel_tables({1: [10, None], 2: [20, 40], 3: [None]})
    )
    pivot_df = stores.store_week_pivot(spark, warehouse_dir)
    assert collect_sorted(pivot_df) == [(1, *[10, None] * 5), (2, *[20, 40] * 5)]
    assert collect_sorted(stores.panel_stores(spark, warehouse_dir)) == [(2,)]


def test_nearest_neighbours_reject_series_with_mismatched_weeks(spark, warehouse):
    weeks_by_store = {3: STUDY_WEEK_STARTS[1:], 5: STUDY_WEEK_STARTS[:9]}
    receipts = [
        make_receipt(1, day, store, None, 10)
        for store, days in weeks_by_store.items()
        for day in days
    ]
    warehouse_dir = warehouse(receipts=receipts, stores=STORES)
    with pytest.raises(ValueError, match="different weeks"):
        stores.store_nearest_neighbours(spark, warehouse_dir, scope=Scope(weeks=9))


def test_store_pairs_agree_with_greedy_closest_pair_matching(spark, awkward):
    panel = store_revenue_series(awkward)
    matches = panel.twins()
    assert collect_sorted(stores.store_twin_pairs(spark, awkward)) == [
        (
            (
                store,
                matches[store],
                pytest.approx(panel.distance(store, matches[store]) / 100),
            )
            if store in matches
            else (store, None, None)
        )
        for store in panel.ids
    ]


def test_shape_clusters_are_scale_invariant(spark, awkward):
    panel = store_revenue_series(awkward)
    positive_mask = panel.values.sum(axis=1) > 0
    actual = (
        stores.store_shape_clusters(spark, awkward).toPandas().sort_values("store_id")
    )
    assert actual.store_id.tolist() == [
        store for store, is_positive in zip(panel.ids, positive_mask) if is_positive
    ]
    normalized_series = (panel.values / panel.values.mean(axis=1, keepdims=True))[
        positive_mask
    ]
    assert_good_clustering(
        normalized_series, actual.cluster.to_numpy(), actual.distance.to_numpy(), 4
    )


def test_forecast_beats_recent_mean_baseline_without_data_leakage(
    spark, large, warehouse
):
    connection = connect_duckdb(large)
    recent_means = connection.sql("""
        SELECT store_id, coalesce(sum(revenue), 0) / 8
        FROM receipts
        WHERE txn_date BETWEEN DATE '2020-03-09' AND DATE '2020-05-03' AND store_id IS NOT NULL
        GROUP BY store_id HAVING count(DISTINCT weekofyear(txn_date)) = 8
        """)
    baseline_by_store = dict(recent_means.fetchall())
    weekly_totals = connection.sql(
        "FROM receipts SELECT store_id, date_trunc('week', txn_date)::DATE, sum(revenue) "
        "GROUP BY ALL"
    )
    revenue_by_store_week = {
        (store, week_start): amount
        for store, week_start, amount in weekly_totals.fetchall()
    }

    forecast_df = stores.store_revenue_forecast(spark, large)
    forecast_rows = forecast_df.collect()
    assert sorted(row.store_id for row in forecast_rows) == sorted(
        4 * list(baseline_by_store)
    )
    assert all(
        row.actual == (revenue_by_store_week.get((row.store_id, row.week_start)) or 0)
        for row in forecast_rows
    )
    total_abs_error = sum(
        abs(row.forecast - float(row.actual)) for row in forecast_rows
    )
    assert total_abs_error < sum(
        abs(baseline_by_store[row.store_id] - float(row.actual))
        for row in forecast_rows
    )

    history = connection.sql(
        "FROM receipts WHERE txn_date < DATE '2020-05-04'"
    ).to_arrow_table()
    history_only_forecast_df = stores.store_revenue_forecast(
        spark, warehouse(receipts=history)
    )
    assert collect_sorted(history_only_forecast_df.drop("actual")) == collect_sorted(
        forecast_df.drop("actual")
    )


def test_forecast_is_never_negative(spark, warehouse):
    warehouse_dir = warehouse(**make_panel_tables({1: [-5], 2: [None], 3: [7]}))
    forecast_df = stores.store_revenue_forecast(spark, warehouse_dir, weeks_ahead=1)
    assert collect_sorted(forecast_df.drop("week_start")) == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 7),
    ]


def test_anomaly_requires_deviation_above_five_mads_and_complete_history(
    spark, warehouse
):
    # This history has a median of 4.5 and a median absolute deviation (MAD) of 2.
    history = [1, 2, 3, 4, 5, 6, 7, 100]
    revenue_by_store = {
        1: [*history, "14.51"],
        2: [*history, "14.50"],
        3: [*history, "-5.51"],
        4: [*history[:4], None, *history[4:], 999],
        5: [5] * 8 + [999],
    }
    receipts = [
        make_receipt(
            1, STUDY_WEEK_STARTS[week] + timedelta(days=6), store, None, amount
        )
        for store, amounts in revenue_by_store.items()
        for week, amount in enumerate(amounts)
    ]
    anomalies_df = stores.store_week_anomalies(spark, warehouse(receipts=receipts))
    assert collect_sorted(anomalies_df.drop("revenue")) == [
        (1, STUDY_WEEK_STARTS[8], 4.5, 2, pytest.approx(5.005)),
        (3, STUDY_WEEK_STARTS[8], 4.5, 2, pytest.approx(-5.005)),
    ]
