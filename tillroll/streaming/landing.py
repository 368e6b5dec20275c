"""Ingests the receipt stream into a deduplicated landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.dates import date_isin
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import filter_not_null
from tillroll.plans.quality.receipts import DELIVERY_SCHEMA, QUARANTINE
from tillroll.sources.ledger import TableStore, StoredTable
from tillroll.sources.scratch import resolve_output_dir
from tillroll.sources.warehouse import Source, stream_table
from tillroll.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_append_stream

DELIVERIES = StoredTable(
    "deliveries",
    DELIVERY_SCHEMA,
    "coalesce(unix_date(txn_date) div 7, 0)",
    order=("txn_date",),
)


def stream_receipt_dedup(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None
) -> DataFrame:
    """Append deduplicated receipt deliveries to a stored table; quarantine rows without an id.

    Duplicates match on every column except ``loaded_at``, so a correction counts as a separate
    delivery. Duplicates can arrive arbitrarily late, so each batch is checked against the stored
    table rather than expiring streaming state. Only stored rows with the batch's purchase dates
    and ids are compared.
    """
    receipts = stream_table(spark, source, "receipts", pace.files_per_batch)
    table_store = TableStore(
        spark, resolve_output_dir(spark, output, "stream_receipt_dedup")
    )
    run_append_stream(receipts, table_store, _append_new_deliveries, pace)
    return table_store.read(DELIVERIES)


def _append_new_deliveries(table_store: TableStore, batch_df: DataFrame) -> None:
    table_store.append(QUARANTINE, batch_df.filter(col("txn_id").isNull()))
    deliveries = filter_not_null(batch_df, "txn_id").drop("loaded_at")
    new_deliveries = deliveries.distinct()
    if not table_store.is_empty(DELIVERIES):
        new_deliveries = new_deliveries.subtract(
            _read_duplicate_candidates(table_store, deliveries)
        )
    table_store.append(DELIVERIES, new_deliveries)


def _read_duplicate_candidates(
    table_store: TableStore, deliveries: DataFrame
) -> DataFrame:
    """Read the stored rows that match the purchase dates and ids in ``deliveries``."""
    arrow_dates = deliveries.select("txn_date").distinct().toArrow()
    week_partitions = table_store.partitions_of(
        DELIVERIES, table_store.spark.createDataFrame(arrow_dates)
    )
    dates = arrow_dates["txn_date"].drop_null().to_pylist()
    return (
        table_store.read(DELIVERIES, week_partitions)
        .filter(col("txn_date").isNull() | date_isin("txn_date", dates))
        .join(
            prepare_lookup_table(deliveries.select("txn_id").distinct()),
            "txn_id",
            "left_semi",
        )
    )
