"""Check that all jobs handle empty tables and that their execution plans scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.compare import get_executed_plan
from tests.warehouses import make_receipt_line, make_receipt
from tests.work import capture_workload_metrics
from tillroll.cli import JOBS
from tillroll.operators.coverage import filter_fully_covered_rows
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.sales import count_headers, weight_by_header_count
from tillroll.plans import customers, experiments, quality, sales
from tillroll.plans.customers.loyalty import build_loyal_profiles

EMPTY_INPUT_ROW_COUNTS = {sales.sales_rollup: 1, experiments.aa_false_positive_rate: 2}


@pytest.fixture
def cluster_sized(settings):
    """Disable auto-broadcast and lower AQE thresholds so small inputs get large-scale plans."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, 60_000, 1, 8).withColumn("key", expr("IF(id % 3 = 0, 0, id)"))


@pytest.fixture(scope="module")
def results(run_side_by_side, empty):
    return run_side_by_side(test_job_copes_with_empty_tables, empty)


@pytest.mark.parametrize("job", JOBS.values())
def test_job_copes_with_empty_tables(results, job):
    assert results[job].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)


def test_weekly_report_pushes_down_filters_and_prunes_columns(spark, small, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")
    scans = re.findall(
        r"FileScan.*", get_executed_plan(sales.weekly_sales_preview(spark, small))
    )
    fact_scans = [scan for scan in scans if "txn_id" in scan]
    assert len(fact_scans) == 2
    for scan in fact_scans:
        assert (
            "GreaterThanOrEqual(txn_date,2019-11-04)" in scan
            and "loaded_at" not in scan
        )


def test_join_audit_pushes_txn_id_filter_into_header_scan(spark, small, settings):
    settings("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(quality.sales_join_audit(spark, small))
    assert re.search(
        r"FileScan.*card_no.*PushedFilters.*LessThanOrEqual\(txn_id,\d+\)", plan
    )


def test_loyal_profiles_use_one_receipt_scan_and_two_shuffles(spark, small):
    plan = get_executed_plan(
        build_loyal_profiles(customers.loyalty_visits(spark, small), 12)
    )
    assert len(re.findall(r"FileScan.*card_no", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("job", [sales.sales_rollup, customers.customer_features])
def test_fact_table_is_scanned_once(spark, small, job):
    assert (
        len(re.findall(r"FileScan.*txn_id", get_executed_plan(job(spark, small)))) == 1
    )


def test_store_aa_study_spark_job_count_is_bounded(spark, medium, tmp_path):
    with capture_workload_metrics(spark, tmp_path) as metrics:
        experiments.store_aa_study(spark, medium)
    # The baseline is 30 jobs; AQE may add a broadcast or two depending on stage completion order.
    assert metrics.jobs <= 33


def test_skewed_receipt_id_avoids_card_product_row_explosion(
    spark, warehouse, tmp_path
):
    n_cards, n_products = 400, 2000
    data_dir = warehouse(
        receipts=[
            make_receipt(7, "2019-05-01", 1, f"card {n}", 1) for n in range(n_cards)
        ],
        receipt_lines=[
            make_receipt_line(7, None, 1, product, 1) for product in range(n_products)
        ],
        products=[(product, "Snacks", None) for product in range(n_products + 10)],
    )
    with capture_workload_metrics(spark, tmp_path) as metrics:
        assert (
            customers.product_recommendations(spark, data_dir).toArrow().num_rows
            == 10 * n_cards
        )
    assert metrics.rows_shuffled + metrics.rows_written < n_cards * n_products / 10


def test_store_sample_applies_group_limit_before_shuffle(spark, small):
    plan = get_executed_plan(experiments.customer_sample_per_store(spark, small))
    assert re.search(r"WindowGroupLimit.*20, Partial", plan)


@pytest.mark.parametrize(
    ("limit", "join"), [("1MB", "BroadcastHash"), ("50k", "SortMerge")]
)
def test_lookup_is_broadcast_only_within_threshold(spark, settings, limit, join):
    settings("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup_df = prepare_lookup_table(
        spark.range(100).withColumn("text", expr("repeat(string(id), 500)"))
    )
    assert join in get_executed_plan(spark.range(10**6).join(lookup_df, "id"))


def test_skewed_card_uses_skew_join(hot_rows, cluster_sized):
    visits_df = hot_rows.withColumn("month", col("id") % 2)
    assert "skew=true" in get_executed_plan(
        filter_fully_covered_rows(visits_df, "key", "month", 2)
    )


def test_skewed_receipt_id_uses_skew_join_without_row_explosion(
    hot_rows, cluster_sized
):
    facts_df = hot_rows.toDF("product_id", "txn_id").withColumns(
        {name: lit(1) for name in ("week", "store_id", "revenue", "margin")}
    )
    result_df = weight_by_header_count(
        facts_df.drop("week"), count_headers(facts_df, "week")
    )
    assert "skew=true" in get_executed_plan(result_df)
    assert result_df.agg(F.sum("revenue")).first()[0] == 20_000**2 + 40_000
