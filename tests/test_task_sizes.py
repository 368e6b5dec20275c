"""Tests that jobs grouping by receipt or card scale by adding tasks, keeping task size bounded."""

from datetime import date, timedelta

import pytest

from tests.compare import assert_same_table, connect_duckdb
from tests.test_against_sql import REFERENCE_SQL
from tests.warehouses import (
    PRODUCTS,
    STORES,
    make_receipt_line,
    make_receipt,
    write_warehouse,
)
from tests.work import capture_workload_metrics
from tillroll import streaming
from tillroll.plans import customers, quality, sales

N_ROWS = 45_000
ROWS_PER_TASK = 2500


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    """Build a skewed warehouse where a third of receipts share one id, day, store and card."""
    receipts, lines = [], []
    for n in range(N_ROWS):
        skewed_id = n if n % 3 else 0
        day = date(2019, 1, 1) + timedelta(skewed_id % 211)
        receipts.append(
            make_receipt(
                skewed_id, day, skewed_id % 7, f"card {skewed_id % 101}", n % 5
            )
        )
        txn_id = skewed_id - skewed_id % 2 if n % 97 else None
        lines.append(
            make_receipt_line(
                txn_id, day, n // 3 % 7, 10 + n % 11, n % 5, n % 4 or None, n % 130
            )
        )
    tables = {
        "receipts": receipts,
        "receipt_lines": lines,
        "stores": STORES,
        "products": PRODUCTS,
    }
    return write_warehouse(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture
def assert_small_tasks(spark, lopsided, settings, monkeypatch, tmp_path):
    """Return a check that a job matches its reference SQL and no task far exceeds ROWS_PER_TASK."""
    monkeypatch.setattr("tillroll.operators.placement.ROWS_PER_TASK", ROWS_PER_TASK)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")

    def check_job(job) -> None:
        with capture_workload_metrics(spark, tmp_path) as metrics:
            actual = job(spark, lopsided).toArrow()
        assert actual.num_rows > 0
        assert_same_table(
            actual, connect_duckdb(lopsided).sql(REFERENCE_SQL[job]).to_arrow_table()
        )
        assert metrics.most_rows_dealt_to_a_task < 1.5 * ROWS_PER_TASK

    return check_job


def test_card_alerts_task_size_is_bounded(assert_small_tasks):
    assert_small_tasks(streaming.stream_shared_card_alerts)


def test_rollup_task_size_is_bounded(assert_small_tasks):
    assert_small_tasks(sales.sales_rollup)


def test_reconciliation_task_size_is_bounded(assert_small_tasks):
    assert_small_tasks(quality.receipt_line_reconciliation)


@pytest.mark.parametrize("n_hot", [0, 20_000])
def test_favourite_categories_shuffle_lines_once_with_bounded_task_size(
    spark, warehouse, settings, monkeypatch, tmp_path, n_hot
):
    monkeypatch.setattr("tillroll.operators.placement.ROWS_PER_TASK", ROWS_PER_TASK)
    settings("spark.sql.autoBroadcastJoinThreshold", "2k")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [
        make_receipt_line(n, None, 1, product, 1)
        for n in range(3000)
        for product in range(10)
    ]
    warehouse_dir = warehouse(
        receipts=[make_receipt(n, "2019-05-01", 1, "A", 1) for n in [*range(3000), 7]],
        receipt_lines=lines + [make_receipt_line(7, None, 1, 0, 1)] * n_hot,
        products=[(product, f"aisle {product}", None) for product in range(10)],
    )
    with capture_workload_metrics(spark, tmp_path) as metrics:
        favourites = customers.customer_favourite_category(
            spark, warehouse_dir
        ).collect()
    top_category_spend = 3001 + 2 * n_hot
    total_spend = 30_010 + 2 * n_hot
    assert favourites == [
        ("A", "aisle 0", top_category_spend, top_category_spend / total_spend)
    ]
    assert metrics.rows_shuffled < 2 * len(lines)
    assert metrics.most_rows_dealt_to_a_task < 1.5 * ROWS_PER_TASK


@pytest.mark.parametrize("n_hot", [0, 20_000])
def test_top_products_shuffle_lines_once_with_bounded_task_size(
    spark, warehouse, settings, monkeypatch, tmp_path, n_hot
):
    monkeypatch.setattr("tillroll.operators.placement.ROWS_PER_TASK", ROWS_PER_TASK)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = [
        make_receipt_line(n, "2019-05-01", n // 50, n % 50, n % 7)
        for n in range(15_000)
    ]
    warehouse_dir = warehouse(
        receipt_lines=lines + [make_receipt_line(7, "2019-05-02", 1, 1, 1)] * n_hot
    )
    with capture_workload_metrics(spark, tmp_path) as metrics:
        actual = sales.top_products_per_store(spark, warehouse_dir).toArrow()
    expected = connect_duckdb(warehouse_dir).sql(
        REFERENCE_SQL[sales.top_products_per_store]
    )
    assert_same_table(actual, expected.to_arrow_table())
    assert metrics.rows_shuffled < 1.5 * len(lines)
    assert metrics.most_rows_dealt_to_a_task < 1.5 * ROWS_PER_TASK


def test_recommendations_shuffle_fact_tables_once(
    spark, warehouse, settings, monkeypatch, tmp_path
):
    monkeypatch.setattr("tillroll.operators.placement.ROWS_PER_TASK", ROWS_PER_TASK)
    settings("spark.sql.autoBroadcastJoinThreshold", "2k")
    txn_ids = [*range(1, 9001), *[0] * 1000]
    warehouse_dir = warehouse(
        receipts=[
            make_receipt(n, "2019-05-01", 1, f"card {n % 2}", 1) for n in txn_ids
        ],
        receipt_lines=[
            make_receipt_line(n, None, 1, 10 + n % 4 if n else 14, 1) for n in txn_ids
        ],
        products=PRODUCTS,
    )
    with capture_workload_metrics(spark, tmp_path) as metrics:
        recommendations = customers.product_recommendations(
            spark, warehouse_dir, min_products=2
        ).collect()
    assert sorted(recommendations) == [
        *[("card 0", 1, 11), ("card 0", 2, 13)],
        *[("card 1", 1, 10), ("card 1", 2, 12), ("card 1", 3, 14)],
    ]
    assert metrics.rows_shuffled < 2 * len(txn_ids)
