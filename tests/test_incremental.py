"""Incremental jobs process each batch exactly once, in any order, with cost tied to batch size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, connect_duckdb
from tests.test_against_sql import REFERENCE_SQL
from tests.warehouses import (
    PRODUCTS,
    STORES,
    append_data_file,
    make_receipt_line,
    make_receipt,
)
from tests.work import capture_workload_metrics
from tillroll import streaming
from tillroll.plans.quality import receipts_latest_upsert
from tillroll.plans.quality.receipts import QUARANTINE
from tillroll.plans.sales import weekly_sales_late_refresh
from tillroll.sources.ledger import TableStore

FACT_TABLES = ("receipts", "receipt_lines")
INCREMENTAL_JOBS = [receipts_latest_upsert, weekly_sales_late_refresh]


def get_batch_predicates(job) -> list[str]:
    """Return the SQL predicates for the three batches defined by the job's default cutoffs."""
    first, second = job.__kwdefaults__["cutoffs"]
    middle = f"loaded_at >= '{first}' AND loaded_at < '{second}'"
    return [f"loaded_at < '{first}'", middle, f"loaded_at >= '{second}'"]


@pytest.fixture
def tables(medium, tmp_path) -> Path:
    """Create a warehouse directory with dimension tables but no fact tables yet."""
    data_dir = tmp_path / "the tables"
    data_dir.mkdir()
    for table in ("stores", "products"):
        append_data_file(
            data_dir, table, connect_duckdb(medium).table(table).to_arrow_table()
        )
    return data_dir


@pytest.mark.parametrize("direction", [1, -1])
@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_processes_batches_incrementally_in_any_order(
    spark, medium, tables, tmp_path, job, direction
):
    output = tmp_path / "output"
    for predicate in get_batch_predicates(job)[::direction]:
        for table in FACT_TABLES:
            append_data_file(
                tables,
                table,
                connect_duckdb(medium)
                .sql(f"FROM {table} WHERE {predicate}")
                .to_arrow_table(),
            )
        result_df = job(spark, tables, output=output)
        assert_matches_sql(result_df, tables, REFERENCE_SQL[job])
    assert assert_matches_sql(result_df, medium, REFERENCE_SQL[job]) > 0
    assert sorted(job(spark, tables, output=output).inputFiles()) == sorted(
        result_df.inputFiles()
    )


@pytest.mark.parametrize("keeps_old_rows", [True, False])
@pytest.mark.parametrize("job", INCREMENTAL_JOBS)
def test_handles_overwritten_source_files(
    spark, awkward, tables, tmp_path, job, keeps_old_rows
):
    first_predicate = get_batch_predicates(job)[0]
    output = tmp_path / "output"
    connection = connect_duckdb(awkward)
    for table in ("stores", "products"):
        pq.write_table(
            connection.table(table).to_arrow_table(), next(tables.glob(f"{table}*/*"))
        )
    for predicate in (first_predicate, f"{keeps_old_rows} OR NOT {first_predicate}"):
        for table in FACT_TABLES:
            batch = connection.sql(f"FROM {table} WHERE {predicate}").to_arrow_table()
            pq.write_table(batch, tables / f"{table}.parquet")
        result_df = job(spark, tables, output=output)
    assert assert_matches_sql(result_df, awkward, REFERENCE_SQL[job]) > 0
    if job is receipts_latest_upsert:
        quarantine_df = TableStore(spark, str(output)).read(QUARANTINE)
        assert (
            assert_matches_sql(
                quarantine_df, awkward, "FROM receipts WHERE txn_id IS NULL"
            )
            > 0
        )


def test_null_loaded_at_raises(spark, warehouse):
    data_dir = warehouse(
        receipts=[make_receipt(1, "2019-01-01", 1, "A", 5, loaded_at=None)]
    )
    with pytest.raises(Exception, match="a row without loaded_at"):
        receipts_latest_upsert(spark, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        *INCREMENTAL_JOBS,
        streaming.stream_loyal_customer_profile,
        streaming.stream_receipt_dedup,
        streaming.stream_shared_card_alerts,
        streaming.stream_weekly_category_sales,
    ],
)
def test_small_batch_shuffles_and_writes_few_rows_despite_large_history(
    spark, warehouse, tmp_path, job
):
    def make_fact_tables(ids: range) -> dict[str, list]:
        visits = [(n, f"2019-11-{4 + n % 23:02}", 1 + n % 5) for n in ids]
        return {
            "receipts": [
                make_receipt(*visit, f"card {visit[0] % 9001}", 1) for visit in visits
            ],
            "receipt_lines": [make_receipt_line(*visit, 10, 1) for visit in visits],
        }

    data_dir = warehouse(
        **make_fact_tables(range(0, 300_000, 7)), stores=STORES, products=PRODUCTS
    )
    job(spark, data_dir, output=tmp_path)
    for table, new_rows in make_fact_tables(range(300_000, 300_010)).items():
        append_data_file(data_dir, table, new_rows)
    with capture_workload_metrics(spark, tmp_path) as metrics:
        result_df = job(spark, data_dir, output=tmp_path)
    assert metrics.rows_shuffled < 1000 and 0 < metrics.rows_written < 100
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[job])


def test_dedup_stream_avoids_redundant_batch_scans(spark, warehouse, tmp_path_factory):
    data_dir = warehouse()
    output = tmp_path_factory.mktemp("output")
    scan_counts = []
    for ids in ([1, 2, None], [2, 3, None]):
        append_data_file(
            data_dir,
            "receipts",
            [make_receipt(n, "2019-01-02", 1, "A", 5) for n in ids],
        )
        with capture_workload_metrics(spark, tmp_path_factory.mktemp("log")) as metrics:
            streaming.stream_receipt_dedup(spark, data_dir, output=output)
        scan_counts.append(metrics.cache_scans)
    assert scan_counts == [2, 4]


def test_dedup_stream_deduplicates_edge_cases_and_quarantines_null_ids(
    spark, warehouse, tmp_path
):
    # Synthetic receipts with nulls, an empty card number and a correction.
    null_id_rows = [make_receipt(None, "2019-01-02", 1, "A", 5)] * 2
    edge_case_rows = [
        make_receipt(1, None, None, None, None),
        make_receipt(2, "2019-01-02", 1, "", 5),
    ] * 2
    later_rows = [
        make_receipt(2, "2019-01-02", 1, None, 5),
        make_receipt(3, "2021-03-04", 1, "A", 5),
    ]
    data_dir = warehouse()
    for batch in (
        null_id_rows,
        edge_case_rows,
        null_id_rows,
        [],
        edge_case_rows + later_rows,
    ):
        append_data_file(data_dir, "receipts", batch)
        result_df = streaming.stream_receipt_dedup(spark, data_dir, output=tmp_path)
    assert (
        assert_matches_sql(
            result_df, data_dir, REFERENCE_SQL[streaming.stream_receipt_dedup]
        )
        == 4
    )
    quarantine_df = TableStore(spark, str(tmp_path)).read(QUARANTINE)
    assert (
        assert_matches_sql(
            quarantine_df, data_dir, "FROM receipts WHERE txn_id IS NULL"
        )
        == 4
    )


def test_stream_does_not_modify_caller_session_config(
    spark, warehouse, settings, monkeypatch
):
    settings("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("a setting was changed")
    )
    data_dir = warehouse(
        stores=STORES, receipts=[make_receipt(1, "2019-01-02", 3, "A", 5)]
    )
    assert streaming.stream_store_week_revenue(spark, data_dir).count() == 1
    monkeypatch.undo()
