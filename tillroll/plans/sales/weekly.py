"""The weekly sales report: loyalty purchases by channel, store, category and week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tillroll.functions.dates import Period, iso_week, week_start
from tillroll.functions.money import line_margin
from tillroll.functions.retail import contains_keyword
from tillroll.operators.sales import (
    aggregate_category_sales,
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
    filter_by_id_range,
)
from tillroll.plans.defaults import REPORT_FORMATS, REPORT_KEYWORD, REPORT_PERIOD
from tillroll.sources.sinks import write_partitions, write_table
from tillroll.sources.warehouse import Source, read_tables

SALES_TABLES = ("receipt_lines", "receipts", "stores", "products")
REPORT_DIMENSIONS = ("shop_type", "plant", "ui2_name")

# Keywords tracked by category managers: popcorn, crisps, cheese and coffee.
TRACKED_KEYWORDS = ("попкорн", "чипсы", "сыр", "кофе")


def weekly_category_sales(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
    formats: Sequence[str] = REPORT_FORMATS,
    output: str | None = None,
    files: int = 1,
) -> DataFrame:
    """Write the weekly report of loyalty purchases for products matching the keyword.

    Overwrites ``output`` with the result of ``weekly_sales_preview`` as ``files`` Parquet files.
    One file is enough because the report size is bounded by the number of stores, categories
    and weeks, regardless of purchase volume.
    """
    report = weekly_sales_preview(
        spark, source, period=period, keyword=keyword, formats=formats
    )
    return write_table(report, output, "weekly_category_sales", files)


def weekly_sales_preview(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
    formats: Sequence[str] = REPORT_FORMATS,
) -> DataFrame:
    """Compute the weekly keyword report without writing it.

    Returns one row per channel, store (``plant``), L2 category (``ui2_name``) and ISO week, with
    revenue (``total_rto``), distinct product count (``total_traffic``) and margin
    (``front_marginality``). The store comes from the line and the week from the receipt header;
    both records must be dated within the period. Duplicate source rows are not deduplicated;
    use ``sales_join_audit`` to detect them.
    """
    lines, receipts, stores, products = read_tables(spark, source, *SALES_TABLES)
    stores = filter_stores_by_format(stores, formats)
    products = filter_products_by_keyword(products, keyword)
    sales = _build_loyalty_sales(lines, receipts, stores, products, period)
    return aggregate_category_sales(
        add_report_dimensions(sales, stores, products), [*REPORT_DIMENSIONS, "week"]
    )


def keyword_sales_batch(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keywords: Sequence[str] = TRACKED_KEYWORDS,
    formats: Sequence[str] = REPORT_FORMATS,
) -> DataFrame:
    """Compute the weekly report for multiple keywords in a single pass over the purchases.

    A product that matches multiple keywords is counted under each of them.
    """
    lines, receipts, stores, products = read_tables(spark, source, *SALES_TABLES)
    stores = filter_stores_by_format(stores, formats)
    keyword_array = lit(sorted(set(keywords))).cast("array<string>")
    matched_products = products.withColumn("keyword", explode(keyword_array)).filter(
        contains_keyword(col("keyword"))
    )
    sales = _build_loyalty_sales(lines, receipts, stores, matched_products, period)
    return aggregate_category_sales(
        add_report_dimensions(sales, stores, matched_products),
        ["keyword", *REPORT_DIMENSIONS, "week"],
    )


def loyalty_sales_lines(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Write all loyalty purchase lines in the period, for drilling down from the report.

    Includes all products and store formats. Each line appears once per matching header row.
    """
    lines, receipts, stores, products = read_tables(spark, source, *SALES_TABLES)
    loyalty_lines = join_loyalty_headers(lines, receipts, period)
    report_lines = to_report_lines(
        add_report_dimensions(loyalty_lines, stores, products)
    )
    return write_table(report_lines, output, "loyalty_sales_lines")


def weekly_sales_history(
    spark: SparkSession,
    source: Source,
    *,
    rebuild: Period | None = None,
    formats: Sequence[str] = REPORT_FORMATS,
    output: str | None = None,
) -> DataFrame:
    """Write weekly loyalty sales for all products to a table partitioned by ``week_start``.

    If ``rebuild`` is set, only the weeks overlapping that period are recomputed, and their
    partitions are overwritten in full. Always returns the entire stored table.
    """
    lines, receipts, stores, products = read_tables(spark, source, *SALES_TABLES)
    stores = filter_stores_by_format(stores, formats)
    rebuild_weeks = rebuild.whole_weeks() if rebuild else None
    receipts = filter_card_receipts(receipts, rebuild_weeks)
    lines = select_sales_lines(
        filter_by_period(
            filter_by_id_range(lines, receipts) if rebuild_weeks else lines
        ),
        stores,
        products,
    )
    sales = weight_by_header_count(lines, count_headers(receipts, week_start()))
    return write_partitions(
        aggregate_category_sales(
            add_report_dimensions(sales, stores, products),
            [*REPORT_DIMENSIONS, "week_start"],
        ),
        output,
        "weekly_sales_history",
        "week_start",
        only=rebuild_weeks.dates()[::7] if rebuild_weeks else None,
    )


def join_loyalty_headers(
    lines: DataFrame, receipts: DataFrame, period: Period
) -> DataFrame:
    """Join the period's lines to each matching loyalty header, using the header's card and date."""
    headers = filter_card_receipts(receipts, period).select(
        "txn_id", "card_no", "txn_date"
    )
    return filter_by_period(lines, period).drop("txn_date").join(headers, "txn_id")


def to_report_lines(enriched_lines: DataFrame) -> DataFrame:
    """Project enriched lines to the report's line schema, adding ISO week and margin."""
    return enriched_lines.select(
        "txn_id",
        col("card_no").alias("zloyid"),
        "txn_date",
        iso_week(),
        "shop_type",
        "plant",
        "product_id",
        "ui2_name",
        "revenue",
        line_margin(),
    )


def _build_loyalty_sales(
    lines: DataFrame,
    receipts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    period: Period,
) -> DataFrame:
    header_counts = count_headers(filter_card_receipts(receipts, period), iso_week())
    return weight_by_header_count(
        select_sales_lines(filter_by_period(lines, period), stores, products),
        header_counts,
    )
