"""Intermediate tables of the weekly report, for tracing a metric back to its source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.dates import Period, iso_week
from tillroll.functions.money import line_margin, total, total_margin
from tillroll.functions.retail import channel_label, contains_keyword
from tillroll.operators.sales import add_report_dimensions
from tillroll.operators.selection import (
    filter_card_receipts,
    filter_by_period,
    filter_products_by_keyword,
    filter_stores_by_format,
)
from tillroll.plans.defaults import REPORT_FORMATS, REPORT_KEYWORD, REPORT_PERIOD
from tillroll.plans.sales.weekly import (
    SALES_TABLES,
    to_report_lines,
    join_loyalty_headers,
)
from tillroll.sources.warehouse import Source, read_table, read_tables


def lines_in_period(
    spark: SparkSession, source: Source, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the receipt lines in the report period."""
    lines = filter_by_period(read_table(spark, source, "receipt_lines"), period)
    return lines.select("txn_id", "store_id", "product_id", "revenue", "cost")


def loyalty_receipts(
    spark: SparkSession, source: Source, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the ID and date of each loyalty card receipt in the report period."""
    return filter_card_receipts(read_table(spark, source, "receipts"), period).select(
        "txn_id", "txn_date"
    )


def report_stores(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    formats: Sequence[str] = REPORT_FORMATS,
) -> DataFrame:
    """Return the stores in the given formats with their total sales for the period."""
    stores = filter_stores_by_format(read_table(spark, source, "stores"), formats)
    store_sales = _aggregate_lines(
        lines_in_period(spark, source, period=period), "store_id"
    )
    store_formats = stores.select("store_id", "store_format")
    return store_formats.join(store_sales, "store_id", "left").fillna(0, "n_lines")


def report_products(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
) -> DataFrame:
    """Return products matching the keyword with their L2 category and total period sales."""
    products = filter_products_by_keyword(
        read_table(spark, source, "products"), keyword
    )
    product_sales = _aggregate_lines(
        lines_in_period(spark, source, period=period), "product_id"
    )
    return (
        products.drop("category_l4")
        .join(product_sales, "product_id", "left")
        .fillna(0, "n_lines")
    )


def keyword_coverage(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
) -> DataFrame:
    """Flag whether each L4 category with sales matches the keyword, to spot spelling variants."""
    lines, products = read_tables(spark, source, "receipt_lines", "products")
    category_sales = _aggregate_lines(
        filter_by_period(lines, period).join(products, "product_id"), "category_l4"
    )
    return category_sales.withColumn("matches", contains_keyword(keyword))


def sales_by_channel(
    spark: SparkSession, source: Source, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate the period's lines by channel; formats outside the report get a null channel."""
    lines, stores = read_tables(spark, source, "receipt_lines", "stores")
    return _aggregate_lines(
        filter_by_period(lines, period).join(stores, "store_id"), channel_label()
    )


def sales_by_iso_week(
    spark: SparkSession, source: Source, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Aggregate the period's lines by ISO week number, using the line date."""
    return _aggregate_lines(
        filter_by_period(read_table(spark, source, "receipt_lines"), period), iso_week()
    )


def product_margins(
    spark: SparkSession, source: Source, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Sum revenue and margin per product, and count the lines with null revenue or cost."""
    return (
        lines_in_period(spark, source, period=period)
        .select("*", line_margin())
        .groupBy("product_id")
        .agg(
            total().alias("revenue"),
            total_margin().alias("margin"),
            count_if(col("margin").isNull()).alias("n_without_margin"),
        )
    )


def keyword_purchases(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
    formats: Sequence[str] = REPORT_FORMATS,
) -> DataFrame:
    """Join the report's input lines to their header, store and product, keeping raw values."""
    lines, receipts, stores, products = read_tables(spark, source, *SALES_TABLES)
    filtered_lines = lines.join(
        filter_products_by_keyword(products, keyword), "product_id"
    ).join(filter_stores_by_format(stores, formats), "store_id")
    return join_loyalty_headers(filtered_lines, receipts, period).select(
        "txn_id",
        "txn_date",
        "store_id",
        "store_format",
        "product_id",
        "category_l2",
        "revenue",
        "cost",
    )


def keyword_report_lines(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
    formats: Sequence[str] = REPORT_FORMATS,
) -> DataFrame:
    """Return the report's input lines with report column names, channel, week and margin."""
    lines, receipts, stores, products = read_tables(spark, source, *SALES_TABLES)
    stores = filter_stores_by_format(stores, formats)
    products = filter_products_by_keyword(products, keyword)
    enriched_lines = add_report_dimensions(lines, stores, products)
    return to_report_lines(join_loyalty_headers(enriched_lines, receipts, period))


def _aggregate_lines(lines: DataFrame, key: ColumnOrName) -> DataFrame:
    return lines.groupBy(key).agg(count("*").alias("n_lines"), total().alias("revenue"))
