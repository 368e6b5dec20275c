"""Tests for the receipt data quality and ingestion jobs, using hand-written rows."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_sorted
from tests.warehouses import (
    PRODUCTS,
    STORES,
    append_data_file,
    make_receipt_line,
    make_receipt,
)
from tillroll.plans import quality
from tillroll.plans.quality.receipts import QUARANTINE
from tillroll.sources.ledger import TableStore


def test_validation_quarantines_invalid_rows_with_first_failed_check(
    spark, warehouse, tmp_path
):
    day = "2019-01-01"
    warehouse_dir = warehouse(
        stores=STORES,
        receipts=[
            make_receipt(None, None, 9, "A", None),
            make_receipt(1, None, 9, "A", None),
            make_receipt(1, day, 9, "A", None),
            make_receipt(1, day, 1, "A", None),
            make_receipt(1, day, 1, None, -5, "2019-01-03"),
            make_receipt(1, day, 1, None, -5, "2019-01-02"),
            make_receipt(1, day, 1, None, -5, "2019-01-02"),
            make_receipt(2, day, 1, None, 5),
            make_receipt(2, day, 1, "", 5),
        ],
    )
    quality.receipt_validation(spark, warehouse_dir, output=tmp_path)
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / table)) for table in ("clean", "quarantine")
    )
    assert collect_sorted(clean_df.selectExpr("txn_id", "day(loaded_at)")) == [(1, 2)]
    assert [status for (status,) in collect_sorted(quarantine_df.select("status"))] == [
        "conflict",
        "conflict",
        "no_date",
        "no_id",
        "no_revenue",
        "repeat",
        "repeat",
        "unknown_store",
    ]


def test_upsert_keeps_entire_latest_record_and_reruns_incrementally(
    spark, warehouse, tmp_path
):
    warehouse_dir = warehouse(
        receipts=[
            make_receipt(1, "2019-01-01", 1, "A", 5, "2019-01-02"),
            make_receipt(1, None, None, None, None, "2019-07-01"),
            make_receipt(2, "2019-01-01", 1, "я", 5, "2020-02-01"),
            make_receipt(2, "2019-01-09", 2, "z", 5, "2020-02-01"),
            make_receipt(2, "2019-01-09", 2, "я", None, "2020-02-01"),
            make_receipt(None, "2019-01-01", 1, "A", 5, "2019-01-02"),
        ]
    )
    for _ in range(2):
        latest_df = quality.receipts_latest_upsert(
            spark, warehouse_dir, output=tmp_path
        )
        assert collect_sorted(latest_df.drop("loaded_at")) == [
            (1, None, None, None, None),
            (2, date(2019, 1, 1), 1, "я", 5),
        ]
        assert TableStore(spark, str(tmp_path)).read(QUARANTINE).count() == 1

    append_data_file(
        warehouse_dir,
        "receipts",
        [make_receipt(1, None, 3, "B", 6, "2020-02-01 00:00:00.000001")],
    )
    latest_df = quality.receipts_latest_upsert(spark, warehouse_dir, output=tmp_path)
    assert collect_sorted(latest_df.select("txn_id", "revenue")) == [(1, 6), (2, 5)]


def test_join_audit_assigns_first_matching_outcome_to_each_line(spark, warehouse):
    day = "2019-12-08"
    headers = [
        make_receipt(2, "2019-12-09", 1, "A", 1),
        make_receipt(2, None, 1, "A", 1),
    ]
    headers += [
        make_receipt(3, day, 1, "", 1),
        make_receipt(3, "2019-11-03", 1, "A", 1),
    ]
    headers += [make_receipt(4, day, 1, "A", 1)] * 2 + [
        make_receipt(None, day, 1, "A", 1)
    ]
    headers += [
        make_receipt(5, "2019-11-04", 3, " ", 1),
        make_receipt(5, day, 1, None, 1),
    ]
    lines = [
        make_receipt_line(5, day, 99, None, 1),
        make_receipt_line(5, day, 1, 99, 2),
        make_receipt_line(5, day, 99, 13, None),
    ]
    lines += [
        make_receipt_line(5, day, None, 10, 4),
        make_receipt_line(1, day, 3, 10, 5),
        make_receipt_line(None, day, 1, 10, 6),
    ]
    lines += [
        make_receipt_line(txn_id, day, 2, 11, 10 * txn_id)
        for txn_id in (1, 2, 3, 4, 5, 5)
    ]
    lines += [make_receipt_line(5, "2019-12-09", 1, 10, 1000)]
    warehouse_dir = warehouse(
        receipts=headers, receipt_lines=lines, stores=STORES, products=PRODUCTS
    )
    assert collect_sorted(quality.sales_join_audit(spark, warehouse_dir)) == [
        ("counted", 2, 100),
        ("header_outside", 1, 20),
        ("multiplied", 1, 40),
        ("no_card", 1, 30),
        ("no_header", 2, 16),
        ("other_format", 1, 5),
        ("other_product", 1, None),
        ("unknown_product", 2, 3),
        ("unknown_store", 1, 4),
    ]


def test_reconciliation_reports_first_discrepancy_and_omits_valid_receipts(
    spark, warehouse
):
    header_values = [
        (2, 1),
        (2, 1),
        (3, 5),
        (3, 5),
        (4, None),
        (5, None),
        (6, "5.01"),
        (7, 5),
        (None, 9),
    ]
    line_values = [
        (1, 5, 1),
        (3, 5, 1),
        (3, 5, 1),
        (4, 2, 1),
        (4, 2, 1),
        (5, 5, 1),
        (6, 5, 1),
    ]
    line_values += [(7, 5, None), (7, None, None), (None, 1, 1)]
    warehouse_dir = warehouse(
        receipts=[
            make_receipt(txn_id, None, 1, None, amount)
            for txn_id, amount in header_values
        ],
        receipt_lines=[
            make_receipt_line(txn_id, None, 1, 10, amount, line_no=n)
            for txn_id, amount, n in line_values
        ],
    )
    assert collect_sorted(
        quality.receipt_line_reconciliation(spark, warehouse_dir)
    ) == [
        (1, "no_header", 0, 1, None, 5),
        (2, "no_lines", 2, 0, 2, None),
        (3, "repeated_header", 2, 2, 10, 10),
        (4, "repeated_line", 1, 2, None, 4),
        (5, "no_amount", 1, 1, None, 5),
        (6, "amount_differs", 1, 1, Decimal("5.01"), 5),
    ]


def test_late_arrival_threshold_is_midnight_on_eighth_day(spark, warehouse):
    warehouse_dir = warehouse(
        receipts=[
            make_receipt(1, "2019-01-07", 1, None, 1, "2019-01-14 23:59:59.999999"),
            *[make_receipt(2, "2019-01-13", 1, None, 2, "2019-01-15")] * 2,
            make_receipt(3, "2019-01-14", None, None, None, "2019-01-12"),
            make_receipt(4, None, 1, None, 100),
        ]
    )
    assert collect_sorted(quality.late_arrival_report(spark, warehouse_dir)) == [
        (None, date(2019, 1, 14), 1, 0, 0, 0, -2),
        (1, date(2019, 1, 7), 3, 2, 5, 4, 7),
    ]


def test_missing_costs_are_imputed_by_product_with_category_fallback(spark, warehouse):
    day, next_week = "2019-11-04", "2019-11-11"
    lines = [
        make_receipt_line(1, day, 1, 10, 100, 50),
        make_receipt_line(1, day, 1, 11, 100, 90),
    ]
    lines += [
        make_receipt_line(2, next_week, 1, product, 10) for product in (10, 12, 14)
    ]
    warehouse_dir = warehouse(receipt_lines=lines, products=PRODUCTS)
    assert collect_sorted(quality.missing_cost_margin(spark, warehouse_dir)) == [
        (None, date(2019, 11, 11), None, 0, 10, None),
        ("Snacks", date(2019, 11, 4), 60, 200, 0, 0),
        ("Snacks", date(2019, 11, 11), None, 0, 20, pytest.approx(10 * 0.5 + 10 * 0.3)),
    ]
