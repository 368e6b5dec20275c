"""Tests that streaming jobs give the same output regardless of batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted
from tests.test_against_sql import REFERENCE_SQL
from tests.warehouses import STORES, append_data_file, make_receipt
from tillroll import streaming
from tillroll.sources.files import Location
from tillroll.sources.ledger import TableStore, Load
from tillroll.streaming.runner import TriggerConfig

FACT_TABLES = ("receipts", "receipt_lines")
DIMENSION_TABLES = ("stores", "products", "pilots", "pilot_stores")


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_recovers_from_failures_without_losing_or_duplicating_rows(
    spark, awkward, tmp_path, monkeypatch, name
):
    job = getattr(streaming, name)
    connection = connect_duckdb(awkward)
    warehouse_dir = tmp_path / "tables"
    output = tmp_path / "output"
    warehouse_dir.mkdir()
    for table in DIMENSION_TABLES:
        append_data_file(warehouse_dir, table, connection.table(table).to_arrow_table())

    def append_fact_batch(bucket_predicate: str) -> None:
        for table in FACT_TABLES:
            batch_sql = f"FROM {table} QUALIFY hash(row_number() OVER ()) % 100 {bucket_predicate}"
            append_data_file(
                warehouse_dir, table, connection.sql(batch_sql).to_arrow_table()
            )

    def run_stream():
        return job(
            spark,
            str(warehouse_dir),
            pace=TriggerConfig(files_per_batch=1),
            output=output,
        )

    def run_with_failure(after_commit: bool) -> None:
        original_publish = Location.publish_text

        def publish_with_failure(location: Location, text: str) -> None:
            if after_commit:
                original_publish(location, text)
            raise ConnectionError("made-up loss of the cluster")

        with monkeypatch.context() as patch:
            patch.setattr(Location, "publish_text", publish_with_failure)
            with pytest.raises(StreamingQueryException, match="made-up"):
                run_stream()

    append_fact_batch("< 60")
    run_with_failure(after_commit=True)
    append_fact_batch("BETWEEN 60 AND 98")
    run_with_failure(after_commit=False)
    append_fact_batch("= 99")
    for backdated_file in warehouse_dir.glob("*/part-2.parquet"):
        os.utime(backdated_file, (0, 0))
    assert assert_matches_sql(run_stream(), str(warehouse_dir), REFERENCE_SQL[job]) > 0


def test_running_stream_processes_new_files_until_stopped(spark, warehouse, tmp_path):
    warehouse_dir = warehouse(
        stores=STORES, receipts=[make_receipt(1, "2019-01-02", 3, "A", 5)]
    )

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not TableStore(spark, str(tmp_path)).has(Load("stream", batch_id)):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = streaming.stream_store_week_revenue
        trigger = TriggerConfig(every="200 milliseconds")
        future = pool.submit(job, spark, warehouse_dir, pace=trigger, output=tmp_path)
        try:
            wait_for_batch(0)
            append_data_file(
                warehouse_dir, "receipts", [make_receipt(2, "2019-01-01", 3, None, 7)]
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted(future.result().select("n_receipts", "total_rto")) == [
        (2, 12)
    ]


def test_late_receipt_triggers_alert_in_next_month(spark, warehouse, tmp_path):
    visits = {"2019-01-26": 1, "2019-01-27": 2, "2019-02-01": 3, "2019-02-02": 3}
    warehouse_dir = warehouse(
        receipts=[make_receipt(1, *visit, "A", 1) for visit in visits.items()]
    )
    assert (
        collect_sorted(
            streaming.stream_shared_card_alerts(spark, warehouse_dir, output=tmp_path)
        )
        == []
    )

    append_data_file(
        warehouse_dir, "receipts", [make_receipt(2, "2019-01-28", 4, "A", 1)] * 2
    )
    alerts_df = streaming.stream_shared_card_alerts(
        spark, warehouse_dir, output=tmp_path
    )
    assert collect_sorted(alerts_df) == [("A", date(2019, 2, 1), 4, 5)]
