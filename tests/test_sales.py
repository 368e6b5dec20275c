"""Tests for the sales jobs: hand-written cases and checks for jobs with no SQL equivalent."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tests.compare import connect_duckdb, collect_sorted
from tests.warehouses import PRODUCTS, STORES, make_receipt_line, make_receipt
from tillroll import Period
from tillroll.plans import sales
from tillroll.plans.sales import refresh
from tillroll.sources.ledger import TableStore

RECEIPTS = [
    make_receipt(1, "2019-11-04", 1, "A", 168),
    make_receipt(2, "2019-11-10", 1, " ", 30),
    make_receipt(3, "2019-12-08", 2, "B", 20),
    make_receipt(4, "2019-12-09", 1, "A", 9),
    make_receipt(5, "2019-11-05", 1, "", 9),
    make_receipt(6, "2019-11-05", 1, None, 9),
    make_receipt(7, "2019-11-05", 3, "A", 9),
    make_receipt(8, "2019-11-06", 1, "A", 10),
    make_receipt(None, "2019-11-06", 1, "A", 10),
]
LINES = [
    make_receipt_line(1, "2019-11-04", 1, 10, 100, 60),
    make_receipt_line(1, "2019-11-04", 1, 11, 50, None),
    make_receipt_line(1, "2019-11-04", 1, 12, 9, 1),
    make_receipt_line(1, "2019-11-04", 1, 13, 9, 1),
    make_receipt_line(2, "2019-11-10", 1, 10, 30, 10),
    make_receipt_line(3, "2019-12-08", 2, 10, 20, 25),
    make_receipt_line(4, "2019-12-09", 1, 10, 9, 1),
    make_receipt_line(5, "2019-11-05", 1, 10, 9, 1),
    make_receipt_line(6, "2019-11-05", 1, 10, 9, 1),
    make_receipt_line(7, "2019-11-05", 3, 10, 9, 1),
    make_receipt_line(8, "2019-11-06", 1, 10, 10, 5),
    make_receipt_line(None, "2019-11-06", 1, 10, 10, 5),
]
EXPECTED_REPORT = [
    ("Offline", 1, "Snacks", 45, 190, 2, 65),
    ("Online", 2, "Snacks", 49, 20, 1, -5),
]


@pytest.fixture
def shop(warehouse):
    def build_warehouse(receipts=RECEIPTS, lines=LINES, stores=STORES):
        return warehouse(
            receipts=receipts, receipt_lines=lines, stores=stores, products=PRODUCTS
        )

    return build_warehouse


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*.parquet"))


def test_weekly_report_writes_single_file_and_overwrites_on_rerun(
    spark, shop, tmp_path
):
    warehouse_dir = shop()
    output = tmp_path / "report"
    assert (
        collect_sorted(sales.weekly_category_sales(spark, warehouse_dir, output=output))
        == EXPECTED_REPORT
    )
    sales.weekly_category_sales(spark, warehouse_dir, keyword="ЧИПСЫ", output=output)
    assert len(list_data_files(output)) == 1
    assert collect_sorted(spark.read.parquet(str(output))) == [
        ("Offline", 1, "Snacks", 45, 9, 1, 8)
    ]


def test_line_is_counted_once_per_header_using_header_week_and_line_store(spark, shop):
    headers = [make_receipt(1, "2019-11-10", 3, "A", 5)] * 2 + [
        make_receipt(1, "2019-11-11", 3, "B", 5)
    ]
    warehouse_dir = shop(
        headers,
        [
            make_receipt_line(1, "2019-11-12", 2, 10, 5, None),
            make_receipt_line(1, "2019-12-09", 2, 11, 7),
        ],
    )
    assert collect_sorted(sales.weekly_sales_preview(spark, warehouse_dir)) == [
        ("Online", 2, "Snacks", 45, 10, 1, None),
        ("Online", 2, "Snacks", 46, 5, 1, None),
    ]


def test_duplicate_store_doubles_sums_but_not_distinct_product_count(spark, shop):
    report_df = sales.weekly_sales_preview(spark, shop(stores=[*STORES, STORES[1]]))
    assert collect_sorted(report_df) == [
        EXPECTED_REPORT[0],
        ("Online", 2, "Snacks", 49, 40, 1, -10),
    ]


def test_rebuild_overwrites_only_selected_partitions_even_when_empty(
    spark, shop, tmp_path
):
    output = tmp_path / "history"
    sales.weekly_sales_history(spark, shop(), output=output)
    original_files = list_data_files(output / "week_start=2019-11-04")

    corrected_dir = shop(
        lines=[
            make_receipt_line(1, "2019-11-04", 1, 10, 1, 1),
            make_receipt_line(4, "2019-12-09", 1, 10, 7, 1),
        ]
    )
    midweek_period = Period.through("2019-12-04", "2019-12-11")
    assert collect_sorted(
        sales.weekly_sales_history(
            spark, corrected_dir, rebuild=midweek_period, output=output
        )
    ) == [
        ("Offline", 1, "Snacks", date(2019, 11, 4), 208, 4, 81),
        ("Offline", 1, "Snacks", date(2019, 12, 9), 7, 1, 6),
    ]
    assert list_data_files(output / "week_start=2019-11-04") == original_files


def test_late_refresh_updates_only_affected_weeks_exactly_once(
    spark, shop, tmp_path, monkeypatch
):
    early, late = "2019-11-20", "2019-11-25"
    warehouse_dir = shop(
        [
            make_receipt(1, "2019-11-04", 1, "A", 1, early),
            make_receipt(2, "2019-11-11", 1, "A", 2, late),
            make_receipt(3, "2019-11-12", 1, "A", 4, early),
        ],
        [
            make_receipt_line(1, "2019-11-04", 1, 10, 1, loaded_at=early),
            make_receipt_line(2, "2019-11-11", 1, 10, 2, loaded_at=early),
            make_receipt_line(3, "2019-11-12", 1, 10, 4, loaded_at=early),
            make_receipt_line(3, "2019-11-12", 1, 11, 8, 3, loaded_at=late),
        ],
    )
    output = str(tmp_path / "report")

    def run_refresh(cutoff: date):
        return sales.weekly_sales_late_refresh(
            spark, warehouse_dir, cutoffs=[cutoff], catch_up=False, output=output
        )

    week_45 = ("Offline", 1, "Snacks", 45, 1, 1, None)
    first_df = run_refresh(date(2019, 11, 25))
    assert collect_sorted(first_df) == [
        week_45,
        ("Offline", 1, "Snacks", 46, 4, 1, None),
    ]

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_add_cells", lambda stored, additions: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_refresh(date(2019, 11, 26))
    assert collect_sorted(
        refresh.read_stored_report(TableStore(spark, output))
    ) == collect_sorted(first_df)

    second_df = run_refresh(date(2019, 11, 26))
    assert collect_sorted(second_df) == [
        week_45,
        ("Offline", 1, "Snacks", 46, 14, 2, 5),
    ]
    (unchanged_file,) = set(first_df.inputFiles()) & set(second_df.inputFiles())
    assert "part=45" in unchanged_file
    assert sorted(run_refresh(date(2019, 11, 26)).inputFiles()) == sorted(
        second_df.inputFiles()
    )


def test_abc_classes_compare_shares_exactly(spark, shop):
    revenue_by_product = {10: "0.80", 11: "0.15", 12: "0.05", 13: "-1"}
    warehouse_dir = shop(
        lines=[
            make_receipt_line(1, "2019-05-01", 1, *sale)
            for sale in revenue_by_product.items()
        ]
    )
    classes_df = sales.product_abc_classes(spark, warehouse_dir).select(
        "product_id", "abc_class"
    )
    assert collect_sorted(classes_df) == [(10, "A"), (11, "B"), (12, "C")]


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, large):
    actual = sales.approx_check_quantiles(spark, large).toArrow()
    connection = connect_duckdb(large)
    connection.register("found", actual)
    checks = connection.sql("""
        SELECT count(*) = n AND bool_or(revenue = point)
            AND count_if(revenue <= point) >= (q - 0.002) * n - 1
            AND count_if(revenue < point) <= (q + 0.002) * n + 1
        FROM (SELECT *, unnest([p50, p90, p99]) AS point, unnest([.5, .9, .99]) AS q FROM found) f
        JOIN (FROM receipts JOIN stores USING (store_id) WHERE revenue IS NOT NULL) r
            ON date_trunc('month', txn_date) = month
            AND (r.store_format, r.region_name) IS NOT DISTINCT FROM (f.store_format, f.region_name)
        GROUP BY f.store_format, f.region_name, month, n, q
        """).fetchall()
    assert checks == [(True,)] * (3 * actual.num_rows) and checks


def test_bootstrap_interval_matches_numpy_resampling(spark, awkward):
    format_totals = connect_duckdb(awkward).sql("""
        SELECT store_format, list([spend, n]) FROM (
            SELECT store_format, sum(revenue)::DOUBLE AS spend, count(*) AS n
            FROM receipts JOIN stores USING (store_id)
            WHERE year(txn_date) = 2019 AND card_no <> '' AND txn_id + revenue IS NOT NULL
            GROUP BY store_format, card_no
        ) GROUP BY store_format HAVING count(*) >= 30
        """)
    cards_by_format = {
        store_format: np.array(sorted(pairs))
        for store_format, pairs in format_totals.fetchall()
    }
    actual = sales.avg_check_bootstrap(spark, awkward).collect()
    assert {row.store_format for row in actual} == set(cards_by_format)
    for row in actual:
        card_totals = cards_by_format[row.store_format]
        resampled_sums = card_totals[
            np.random.default_rng(1).integers(
                len(card_totals), size=(4000, len(card_totals))
            )
        ].sum(axis=1)
        quantiles = np.quantile(
            resampled_sums[:, 0] / resampled_sums[:, 1], [0.005, 0.06, 0.94, 0.995]
        )
        assert row.n_cards == len(card_totals)
        assert row.avg_check == pytest.approx(np.divide(*card_totals.sum(axis=0)))
        assert (
            quantiles[0] <= row.lo <= quantiles[1]
            and quantiles[2] <= row.hi <= quantiles[3]
        )


def test_rollup_counts_distinct_receipts_per_group(spark, shop):
    lines = [make_receipt_line(1, None, 3, 10, 5, 2)] * 2 + [
        make_receipt_line(1, None, 4, 11, 7),
        make_receipt_line(1, None, 3, 99, 1, 1),
    ]
    lines += [
        make_receipt_line(1, None, 99, None, None),
        make_receipt_line(None, None, 5, 12, 2, 3),
        make_receipt_line(2, None, 5, 10, 4),
    ]
    assert collect_sorted(sales.sales_rollup(spark, shop(lines=lines))) == [
        (0, None, None, None, 24, 5, 2, 4),
        (1, None, None, None, None, None, 1, 0),
        (1, "D", None, None, 24, 5, 2, 4),
        (2, None, None, None, None, None, 1, 0),
        (2, "D", "North", None, 7, None, 1, 1),
        (2, "D", "South", None, 17, 5, 2, 3),
        (3, None, None, None, None, None, 1, 0),
        (3, "D", "North", "Snacks", 7, None, 1, 1),
        (3, "D", "South", None, 1, 0, 1, 1),
        (3, "D", "South", "Snacks", 16, 5, 2, 2),
    ]


@pytest.fixture
def promoted_shop(warehouse) -> str:
    """Build a warehouse of noisy daily sales with a known promotion effect.

    From November 2019, traffic doubles and popcorn gets a seasonal lift in every store.
    Only store 1 (format S) promotes it: daily popcorn revenue rises by 300 and crisps
    revenue falls by 100.
    """
    rng, lines = np.random.default_rng(0), []
    for day in Period.through("2018-12-01", "2019-12-08").dates():
        in_promo_period = day >= date(2019, 11, 4)
        for store in (1, 2, 3):
            baseline = (
                np.array([100 * (1 + in_promo_period / 2), 400, 3000])
                * (1 + in_promo_period)
                * rng.uniform(1, 2)
            )
            amounts = (
                baseline * rng.normal(1, 0.05, 3)
                + in_promo_period * (store == 1) * np.r_[300, -100, 0]
            )
            product_sales = zip((10, 12, 20), amounts.round().tolist())
            lines += [
                make_receipt_line(None, day, store, product, revenue, revenue / 2)
                for product, revenue in product_sales
            ]
    products = [*PRODUCTS, (20, "Dairy", "кефир")]
    return warehouse(receipt_lines=lines, stores=STORES, products=products)


def test_promotion_uplift_recovers_injected_effect_despite_traffic_and_seasonality(
    spark, promoted_shop
):
    actual = sales.keyword_promotion_uplift(
        spark, promoted_shop, control_formats=["D"]
    ).collect()
    control, unpromoted, promoted = sorted(actual)
    assert control.net_revenue == pytest.approx(0, abs=1e-6)
    assert abs(unpromoted.net_revenue) < 3 * unpromoted.net_revenue_error
    expected_effects = {
        "extra_revenue": 300 * 35,
        "net_revenue": 200 * 35,
        "net_margin": 100 * 35,
    }
    for metric, amount in expected_effects.items():
        assert (
            abs(promoted[metric] - amount)
            < 3 * promoted[f"{metric}_error"]
            < amount / 2
        )
    cannibalized_revenue = promoted.extra_revenue - promoted.net_revenue
    assert promoted.displaced_revenue == pytest.approx(cannibalized_revenue)


def test_promotion_uplift_detects_no_effect_in_placebo_period(spark, promoted_shop):
    placebo_period = Period.starting(date(2019, 8, 5), 35)
    actual = sales.keyword_promotion_uplift(
        spark, promoted_shop, period=placebo_period
    ).collect()
    assert len(actual) == 3
    for row in actual:
        assert abs(row.extra_revenue) < 3 * row.extra_revenue_error < 300
        assert abs(row.net_revenue) < 3 * row.net_revenue_error


def test_top_products_include_duplicates_and_returns_and_skip_incomplete_lines(
    spark, warehouse
):
    # Synthetic lines: a duplicate, a tie, a month of net returns, and one null in each column used.
    sold = [("2019-05-01", 1, 11, 2)] * 2 + [
        ("2019-05-31", 1, 10, 4),
        ("2019-05-02", 1, 12, 2),
    ]
    returned = [("2019-06-01", 1, 10, 1), ("2019-06-02", 1, 10, -3)]
    incomplete = [
        (None, 1, 10, 9),
        ("2019-05-01", None, 10, 9),
        ("2019-05-01", 1, None, 9),
    ]
    incomplete.append(("2019-05-01", 2, 10, None))
    warehouse_dir = warehouse(
        receipt_lines=[
            make_receipt_line(None, *row) for row in sold + returned + incomplete
        ]
    )
    assert collect_sorted(
        sales.top_products_per_store(spark, warehouse_dir, top=2)
    ) == [
        (1, date(2019, 5, 1), 1, 10, 4, 0.4),
        (1, date(2019, 5, 1), 2, 11, 4, 0.4),
        (1, date(2019, 6, 1), 1, 10, -2, None),
    ]
