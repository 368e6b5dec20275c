"""Streaming revenue aggregations over receipts and receipt lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, size

from tillroll.functions.dates import Period, week_start
from tillroll.functions.money import total
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import filter_by_period
from tillroll.plans.defaults import (
    IDS_PER_PARTITION,
    REPORT_FORMATS,
    REPORT_KEYWORD,
    REPORT_PERIOD,
)
from tillroll.plans.sales.refresh import RunningReport, read_stored_report
from tillroll.sources.ledger import TableStore, StoredTable
from tillroll.sources.scratch import resolve_output_dir
from tillroll.sources.warehouse import Source, read_table, read_tables, stream_table
from tillroll.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_append_stream,
    run_update_stream,
)

STORE_WEEKS = StoredTable(
    "store_weeks",
    "store_id bigint, week_start date, store_format string, subject_code int, n_receipts bigint, "
    "total_rto decimal(28,2)",
    partition="year(week_start) * 100 + month(week_start)",
)
PILOT_DAYS = StoredTable(
    "pilot_days",
    "pilot_id bigint, txn_date date, n_stores bigint, n_receipts bigint, revenue decimal(28,2)",
    partition="year(txn_date) * 100 + month(txn_date)",
)


def stream_store_week_revenue(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None,
) -> DataFrame:
    """Maintain weekly receipt counts and revenue per store, including arbitrarily late receipts.

    The state is one row per store and week regardless of receipt volume, so it needs no
    watermark. Only the weeks that a batch changes are upserted.
    """
    weekly_totals = (
        filter_by_period(stream_table(spark, source, "receipts", pace.files_per_batch))
        .join(read_table(spark, source, "stores"), "store_id")
        .groupBy("store_id", week_start())
        .agg(count("*").alias("n_receipts"), total().alias("total_rto"))
    )

    def write_batch(table_store: TableStore, updates_df: DataFrame) -> None:
        enriched_df = updates_df.join(
            read_table(spark, source, "stores"), "store_id", "left"
        )
        table_store.upsert(
            STORE_WEEKS, enriched_df.drop("region_name"), ["store_id", "week_start"]
        )

    table_store = TableStore(
        spark, resolve_output_dir(spark, output, "stream_store_week_revenue")
    )
    run_update_stream(weekly_totals, table_store, write_batch, pace)
    return table_store.read(STORE_WEEKS)


def stream_pilot_daily_revenue(
    spark: SparkSession,
    source: Source,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None,
) -> DataFrame:
    """Aggregate the daily revenue of each active pilot's test stores from the receipt stream.

    The state is one row per pilot and day. Pilots and their store lists are read once per run.
    """
    pilots, pilot_stores = read_tables(spark, source, "pilots", "pilot_stores")
    is_pilot_active = col("txn_date").between(
        col("start_date"), coalesce("end_date", "txn_date")
    )
    daily_totals = (
        stream_table(spark, source, "receipts", pace.files_per_batch)
        .join(
            prepare_lookup_table(
                pilot_stores.distinct().join(pilots.drop("title"), "pilot_id")
            ),
            "store_id",
        )
        .filter(is_pilot_active)
        .groupBy("pilot_id", "txn_date")
        .agg(
            size(collect_set("store_id")).cast("bigint").alias("n_stores"),
            count("*").alias("n_receipts"),
            total().alias("revenue"),
        )
    )

    def write_batch(table_store: TableStore, updates_df: DataFrame) -> None:
        table_store.upsert(PILOT_DAYS, updates_df, ["pilot_id", "txn_date"])

    table_store = TableStore(
        spark, resolve_output_dir(spark, output, "stream_pilot_daily_revenue")
    )
    run_update_stream(daily_totals, table_store, write_batch, pace)
    return table_store.read(PILOT_DAYS)


def stream_weekly_category_sales(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
    formats: Sequence[str] = REPORT_FORMATS,
    ids_per_partition: int = IDS_PER_PARTITION,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the weekly keyword report from the receipt header and line streams.

    Headers and lines can arrive in either order, with unbounded delay. Unmatched rows are
    therefore buffered in stored tables rather than executor state, where they would never expire.
    """
    report = RunningReport.of(
        spark, source, period, keyword, formats, ids_per_partition
    )
    lines = report.wanted_lines(
        stream_table(spark, source, "receipt_lines", pace.files_per_batch)
    )
    headers = report.wanted_headers(
        stream_table(spark, source, "receipts", pace.files_per_batch)
    )

    def write_batch(table_store: TableStore, batch_df: DataFrame) -> None:
        is_header = col("week").isNotNull()
        report.absorb(
            table_store, batch_df.filter(~is_header), batch_df.filter(is_header)
        )

    output_dir = resolve_output_dir(spark, output, "stream_weekly_category_sales")
    table_store = TableStore(
        spark, output_dir, period=period, keyword=keyword, formats=sorted(formats)
    )
    run_append_stream(
        lines.unionByName(headers, allowMissingColumns=True),
        table_store,
        write_batch,
        pace,
    )
    return read_stored_report(table_store)
