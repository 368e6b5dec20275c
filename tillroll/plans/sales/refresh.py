"""Incremental refresh of the stored weekly keyword report as headers and lines arrive."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    flatten,
    size,
)

from tillroll.functions.dates import Period, iso_week
from tillroll.functions.money import total, total_margin
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.sales import (
    count_headers,
    add_report_dimensions,
    select_sales_lines,
    weight_by_header_count,
)
from tillroll.operators.selection import (
    filter_card_receipts,
    filter_by_period,
    filter_products_by_keyword,
    filter_stores_by_format,
)
from tillroll.plans.defaults import (
    IDS_PER_PARTITION,
    REPORT_FORMATS,
    REPORT_KEYWORD,
    REPORT_PERIOD,
)
from tillroll.plans.sales.weekly import REPORT_DIMENSIONS
from tillroll.sources.ledger import TableStore, StoredTable
from tillroll.sources.loads import apply_new_loads
from tillroll.sources.scratch import materialize, resolve_output_dir
from tillroll.sources.warehouse import Source, read_tables

REFRESH_CUTOFFS = (date(2019, 11, 25), date(2019, 12, 10))

# Join state: previously loaded rows, with only the columns needed to join late-arriving data.
LINE_SCHEMA = "txn_id bigint, store_id bigint, product_id bigint, revenue decimal(18,2), margin decimal(21,4)"
HEADER_SCHEMA = "txn_id bigint, week int, copies bigint"

# Each report row stores its product ids because distinct counts are not additive.
REPORT = StoredTable(
    "report",
    "shop_type string, plant bigint, ui2_name string, week int, total_rto decimal(28,2), "
    "products array<bigint>, front_marginality decimal(31,4)",
    partition="week",
)


@dataclass(frozen=True)
class RunningReport:
    """An incrementally maintained weekly report for the given stores, products and period."""

    stores: DataFrame
    products: DataFrame
    period: Period
    ids_per_partition: int

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: Source,
        period: Period,
        keyword: str,
        formats: Sequence[str],
        ids_per_partition: int,
    ) -> "RunningReport":
        stores, products = read_tables(spark, source, "stores", "products")
        dimensions = filter_stores_by_format(
            stores, formats
        ), filter_products_by_keyword(products, keyword)
        return cls(*dimensions, period, ids_per_partition)

    def wanted_lines(self, lines: DataFrame) -> DataFrame:
        return select_sales_lines(
            filter_by_period(lines, self.period), self.stores, self.products
        )

    def wanted_headers(self, receipts: DataFrame) -> DataFrame:
        return filter_card_receipts(receipts, self.period).select("txn_id", iso_week())

    def absorb(
        self, table_store: TableStore, lines: DataFrame, headers: DataFrame
    ) -> None:
        """Merge new, pre-filtered lines and headers into the report, updating only affected weeks.

        New lines are joined to all headers, and existing lines to new headers, so each pair is
        added exactly once regardless of arrival order. Reads are pruned to the id partitions of
        the new rows and filtered to matching ids.
        """
        table_layout = f"txn_id div {self.ids_per_partition}", ("txn_id",)
        line_table = StoredTable("lines", LINE_SCHEMA, *table_layout)
        header_table = StoredTable("headers", HEADER_SCHEMA, *table_layout)

        new_headers = table_store.append(header_table, count_headers(headers, "week"))
        existing_lines = _read_matching_rows(table_store, line_table, new_headers)
        new_lines = table_store.append(line_table, lines)
        all_headers = _read_matching_rows(table_store, header_table, new_lines)
        sales = weight_by_header_count(new_lines, all_headers).union(
            weight_by_header_count(existing_lines, new_headers)
        )
        grouped_sales = add_report_dimensions(
            sales, self.stores, self.products
        ).groupBy(*REPORT_DIMENSIONS, "week")
        increments = grouped_sales.agg(
            total().alias("total_rto"),
            collect_set("product_id").alias("products"),
            total_margin().alias("front_marginality"),
        )
        table_store.merge(REPORT, materialize(increments), _add_cells)


def read_stored_report(table_store: TableStore) -> DataFrame:
    """Return the report as of the last committed load."""
    n_products = size("products").cast("bigint").alias("total_traffic")
    return table_store.read(REPORT).select(
        *REPORT_DIMENSIONS, "week", "total_rto", n_products, "front_marginality"
    )


def weekly_sales_late_refresh(
    spark: SparkSession,
    source: Source,
    *,
    cutoffs: Sequence[date] = REFRESH_CUTOFFS,
    catch_up: bool = True,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
    formats: Sequence[str] = REPORT_FORMATS,
    ids_per_partition: int = IDS_PER_PARTITION,
    output: str | None = None,
) -> DataFrame:
    """Incrementally merge late-arriving headers and lines into the stored weekly keyword report.

    Each run reads only unprocessed rows, regardless of file arrival order, so the job is idempotent
    and safe to restart. ``cutoffs`` splits the rows into loads by ``loaded_at``. With ``catch_up``,
    all newer rows form a final load, after which the report matches a full recomputation.
    """
    report = RunningReport.of(
        spark, source, period, keyword, formats, ids_per_partition
    )

    def merge_load(
        table_store: TableStore, lines: DataFrame, receipts: DataFrame
    ) -> None:
        report.absorb(
            table_store, report.wanted_lines(lines), report.wanted_headers(receipts)
        )

    fact_tables = read_tables(spark, source, "receipt_lines", "receipts")
    output_dir = resolve_output_dir(spark, output, "weekly_sales_late_refresh")
    table_store = TableStore(
        spark, output_dir, period=period, keyword=keyword, formats=sorted(formats)
    )
    apply_new_loads(table_store, fact_tables, merge_load, cutoffs, catch_up)
    return read_stored_report(table_store)


def _read_matching_rows(
    table_store: TableStore, table: StoredTable, new_rows: DataFrame
) -> DataFrame:
    txn_ids = prepare_lookup_table(new_rows.select("txn_id").distinct())
    return table_store.read(table, table_store.partitions_of(table, txn_ids)).join(
        txn_ids, "txn_id", "left_semi"
    )


def _add_cells(existing: DataFrame, increments: DataFrame) -> DataFrame:
    return (
        existing.unionByName(increments)
        .groupBy(*REPORT_DIMENSIONS, "week")
        .agg(
            total("total_rto").alias("total_rto"),
            array_distinct(flatten(collect_list("products"))).alias("products"),
            total_margin("front_marginality").alias("front_marginality"),
        )
    )
