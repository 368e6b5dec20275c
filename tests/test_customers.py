"""Tests for customer jobs on handcrafted data, and for those with no SQL equivalent."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import assert_good_clustering, card_spend_series
from tests.compare import connect_duckdb, collect_sorted
from tests.warehouses import PRODUCTS, STORES, make_receipt_line, make_receipt
from tillroll import Period
from tillroll.plans import customers
from tillroll.plans.customers.reach import estimate_reach_from_sketches

MONTHS = [date(2019, month, 1) for month in range(1, 13)]


def test_profile_requires_every_month_in_store_format_and_breaks_ties_by_lowest_id(
    spark, warehouse, tmp_path
):
    receipts = [
        make_receipt(day.month, day, 4 - day.month % 2, "A", 10) for day in MONTHS
    ]
    receipts += [make_receipt(13, "2020-01-01", 4, "A", 10)]
    receipts += [
        make_receipt(14, day, 3 if day.month < 12 else 1, "B", 10) for day in MONTHS
    ]
    folder = warehouse(receipts=receipts, stores=STORES)
    output = tmp_path / "profiles"
    profiles = customers.loyal_customer_profile(spark, folder, output=output)
    assert collect_sorted(profiles) == [("A", 120, 12, 2, 10, 10, 1, 2, 3, 6)]

    eleven_month_profiles = customers.loyal_customer_profile(
        spark, folder, months=11, output=output
    )
    assert collect_sorted(
        eleven_month_profiles.select("zloyid", "avg_monthly_rto")
    ) == [("B", 10)]
    assert len(list(output.glob("part-*"))) == 1


def test_profile_includes_whitespace_card_with_null_ids_and_amounts(spark, warehouse):
    tuesdays = [day.replace(day=1 + (1 - day.weekday()) % 7) for day in MONTHS]
    receipts = [make_receipt(None, day, 9, " ", None) for day in tuesdays]
    folder = warehouse(receipts=receipts, stores=[(9, "D", None, None)])
    profiles = customers.loyal_customer_profile(spark, folder)
    assert collect_sorted(profiles) == [(" ", None, 0, 1, None, None, 0, 0, 9, 3)]


def test_rebuild_overwrites_rolling_windows_without_duplicates(
    spark, warehouse, tmp_path
):
    def make_warehouse(amount: int) -> str:
        days = [*MONTHS, date(2020, 1, 31), date(2020, 3, 1)]
        return warehouse(
            receipts=[make_receipt(1, day, 3, "A", amount) for day in days],
            stores=STORES,
        )

    output = tmp_path / "rolling"
    customers.rolling_loyal_profiles(spark, make_warehouse(1), output=output)
    january = Period.through("2020-01-10", "2020-01-11")
    rebuilt = customers.rolling_loyal_profiles(
        spark, make_warehouse(2), rebuild=january, output=output
    )
    assert collect_sorted(rebuilt) == [
        ("A", date(2019, 12, 1), 12, 12, 1, 3),
        ("A", date(2020, 1, 1), 24, 12, 1, 3),
    ]


def test_null_category_can_be_favourite_but_ranks_last_in_ties(spark, warehouse):
    folder = warehouse(
        receipts=[
            make_receipt(1, "2019-05-01", 1, "A", 1),
            make_receipt(2, "2019-05-01", 1, "B", 1),
        ],
        receipt_lines=[
            make_receipt_line(1, None, 1, product, 1) for product in (10, 14, 99)
        ]
        + [make_receipt_line(2, None, 1, product, 1) for product in (10, None)],
        products=PRODUCTS,
    )
    favourites = customers.customer_favourite_category(spark, folder)
    assert collect_sorted(favourites) == [
        ("A", None, 2, 2 / 3),
        ("B", "Snacks", 1, 0.5),
    ]


def test_favourite_category_counts_duplicates_and_skips_missing_keys(spark, warehouse):
    # Synthetic rows: duplicate headers and products, a receipt on two cards, missing IDs and cards.
    receipt_cards = [
        (1, "A"),
        (1, "A"),
        (1, " "),
        (2, "B"),
        (3, ""),
        (3, None),
        (None, "C"),
        (4, "D"),
    ]
    line_items = [
        (1, 1),
        (1, 2),
        (1, 2),
        (1, None),
        (2, 3),
        (2, 99),
        (3, 1),
        (None, 1),
        (5, 1),
    ]
    categories = [(1, "b"), (2, ""), (3, "я"), (3, "Я"), (None, "a")]
    folder = warehouse(
        receipts=[
            make_receipt(txn_id, "2019-05-01", 1, card, 1)
            for txn_id, card in receipt_cards
        ]
        + [make_receipt(5, day, 1, "E", 1) for day in (None, "2020-01-01")],
        receipt_lines=[
            make_receipt_line(txn_id, None, None, product, None)
            for txn_id, product in line_items
        ],
        products=[(*product, None) for product in categories],
    )
    favourites = customers.customer_favourite_category(spark, folder)
    assert collect_sorted(favourites) == [
        (" ", "", 2, 0.5),
        ("A", "", 4, 0.5),
        ("B", "Я", 1, 1 / 3),
    ]


def test_approx_reach_is_within_tolerance_and_reproducible_from_stored_sketches(
    spark, large, tmp_path
):
    exact = connect_duckdb(large).sql("""
        SELECT CASE WHEN grouping(store_id) = 0 THEN 'store'
                    WHEN grouping(region_name) = 0 THEN 'region' ELSE 'chain' END,
            region_name, store_id, month, count(*), count(DISTINCT card_no)
        FROM (SELECT *, date_trunc('month', txn_date)::DATE AS month FROM receipts)
        JOIN stores USING (store_id)
        WHERE card_no <> '' AND month IS NOT NULL
        GROUP BY ROLLUP (region_name, store_id), ROLLUP (month)
        """)
    expected = {row[:4]: row[4:] for row in exact.fetchall()}
    actual = collect_sorted(
        customers.approx_customer_reach(spark, large, output=tmp_path / "sketches")
    )
    assert len(actual) == len(expected)
    for *key, n_receipts, n_cards in actual:
        expected_receipts, expected_cards = expected[tuple(key)]
        assert n_receipts == expected_receipts
        assert abs(n_cards - expected_cards) <= max(2, 0.05 * expected_cards)
    assert (
        collect_sorted(
            estimate_reach_from_sketches(spark.read.parquet(str(tmp_path / "sketches")))
        )
        == actual
    )


@pytest.mark.parametrize("options", [{}, {"cell_size": 24}])
def test_approx_neighbours_reach_90_percent_recall_across_cell_sizes(
    spark, large, options
):
    cards = card_spend_series(large)
    actual = collect_sorted(
        customers.approx_customer_neighbours(spark, large, **options)
    )
    assert [row[:2] for row in actual] == [
        (card, n) for card in cards.ids for n in range(1, 6)
    ]
    assert len(
        {(card, neighbour) for card, _, neighbour, _ in actual if card != neighbour}
    ) == len(actual)
    distances = np.reshape([row[3] for row in actual], (-1, 5))
    assert distances.ravel() == pytest.approx(
        [cards.distance(r[0], r[2]) / 100 for r in actual]
    )
    fifth_nearest_distance = np.sqrt(np.sort(cards.squares, axis=1)[:, [5]]) / 100
    assert (np.diff(distances) >= 0).all() and np.mean(
        distances <= fifth_nearest_distance + 1e-9
    ) >= 0.9


def test_cohorts_have_a_row_for_every_month_up_to_the_latest(spark, warehouse):
    visits = [("A", "2019-12-31", 5), ("A", "2019-12-31", 5), ("A", "2020-02-01", None)]
    visits += [("a", "2019-12-01", 1), (" ", "2020-01-15", 7)]
    visits += [("", "2020-05-01", 9), ("B", None, 9)]
    folder = warehouse(
        receipts=[
            make_receipt(None, day, None, card, amount) for card, day, amount in visits
        ]
    )
    december = date(2019, 12, 1)
    january = date(2020, 1, 1)
    assert collect_sorted(customers.cohort_retention(spark, folder)) == [
        (december, 0, 2, 2, 1, 11),
        (december, 1, 2, 0, 0, 0),
        (december, 2, 2, 1, 0.5, 0),
        (january, 0, 1, 1, 1, 7),
        (january, 1, 1, 0, 0, 0),
    ]


def test_monthly_flow_counts_new_retained_reactivated_and_churned_cards_per_store(
    spark, warehouse
):
    visit_months = {
        (1, "A"): [0, 0, 1, 4],
        (1, "B"): [1],
        (2, "A"): [1],
        (None, "A"): [7],
        (1, ""): [7],
    }
    receipts = [
        make_receipt(1, MONTHS[n], *key, 1)
        for key, months in visit_months.items()
        for n in months
    ]
    assert collect_sorted(
        customers.customer_monthly_flow(spark, warehouse(receipts=receipts))
    ) == [
        (1, MONTHS[0], 1, 0, 0, 0),
        (1, MONTHS[1], 1, 1, 0, 0),
        (1, MONTHS[2], 0, 0, 0, 2),
        (1, MONTHS[4], 0, 0, 1, 0),
        (2, MONTHS[1], 1, 0, 0, 0),
        (2, MONTHS[2], 0, 0, 0, 1),
    ]


def test_segments_cluster_customers_by_category_share(spark, awkward):
    lines = connect_duckdb(awkward).sql("""
        SELECT card_no, category_l2
        FROM receipts r JOIN receipt_lines USING (txn_id) JOIN products USING (product_id)
        WHERE card_no <> '' AND year(r.txn_date) = 2019 AND category_l2 IS NOT NULL
        """)
    counts = lines.df().value_counts().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 20]
    segments = (
        customers.customer_segments(spark, awkward)
        .toPandas()
        .set_index("card_no")
        .sort_index()
    )
    assert segments.n_lines.to_dict() == counts.sum(axis=1).to_dict()
    shares = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    assert_good_clustering(
        shares, segments.segment.to_numpy(), segments.distance.to_numpy(), 6
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_lapse_model_outperforms_recency_baseline_on_next_quarter(spark, large):
    predictions = customers.customer_lapse_prediction(spark, large).toPandas()
    expected = connect_duckdb(large).sql("""
        SELECT card_no, DATE '2020-01-01' - max(txn_date) FILTER (year(txn_date) = 2019) AS days,
            count_if(txn_date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31') = 0
        FROM receipts WHERE card_no <> '' GROUP BY card_no HAVING days <= 92
        """)
    actual = predictions[["card_no", "recency_days", "lapsed"]].itertuples(
        index=False, name=None
    )
    assert sorted(actual) == sorted(expected.fetchall())
    baseline_auc = roc_auc(predictions.recency_days, predictions.lapsed)
    assert roc_auc(predictions.probability, predictions.lapsed) > baseline_auc + 0.01
    assert predictions.probability.mean() == pytest.approx(
        predictions.lapsed.mean(), abs=0.1
    )


def test_future_receipts_do_not_leak_into_lapse_probability(spark, medium, warehouse):
    past_receipts = (
        connect_duckdb(medium)
        .sql("FROM receipts WHERE year(txn_date) < 2020")
        .to_arrow_table()
    )
    with_future_df, without_future_df = (
        customers.customer_lapse_prediction(spark, folder).select(
            "card_no", "probability"
        )
        for folder in (medium, warehouse(receipts=past_receipts))
    )
    assert collect_sorted(with_future_df) == collect_sorted(without_future_df)


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, large
):
    purchases = connect_duckdb(large).sql("""
        SELECT year(r.txn_date), card_no, list(DISTINCT product_id)
        FROM receipts r JOIN receipt_lines USING (txn_id) JOIN products USING (product_id)
        WHERE card_no <> '' GROUP BY ALL
        """)
    purchases_by_year = defaultdict(dict)
    for year, card, products in purchases.fetchall():
        purchases_by_year[year][card] = set(products)
    buyer_counts = Counter(
        product for history in purchases_by_year[2019].values() for product in history
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for card, _, product in collect_sorted(
        customers.product_recommendations(spark, large)
    ):
        recommendations[card].append(product)
    assert set(recommendations) == {
        card for card, history in purchases_by_year[2019].items() if len(history) >= 10
    }

    hits = baseline_hits = 0
    for card, recommended in recommendations.items():
        history, future_purchases = purchases_by_year[2019][card], purchases_by_year[
            2020
        ].get(card, set())
        assert len(set(recommended) - history) == 10
        baseline = [
            product
            for product in best_sellers[: len(history) + 10]
            if product not in history
        ][:10]
        hits += len(future_purchases.intersection(recommended))
        baseline_hits += len(future_purchases.intersection(baseline))
    assert hits > 1.1 * baseline_hits


def test_recommends_all_unpurchased_products_when_catalogue_is_small(spark, warehouse):
    folder = warehouse(
        receipts=[
            make_receipt(1, "2019-05-01", 1, "A", 1),
            make_receipt(2, "2020-05-01", 1, "A", 1),
        ],
        receipt_lines=[
            make_receipt_line(1, None, 1, product, 1)
            for product in (10, 10, 12, 99, None)
        ]
        + [make_receipt_line(2, None, 1, 11, 1)],
        products=PRODUCTS,
    )
    recommendations = collect_sorted(
        customers.product_recommendations(spark, folder, min_products=2)
    )
    assert recommendations == [("A", 1, 11), ("A", 2, 13), ("A", 3, 14)]
