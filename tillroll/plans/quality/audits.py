"""Data quality audits that identify sources of error in the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    shiftright,
    to_date,
    when,
)

from tillroll.functions.dates import Period, week_start
from tillroll.functions.money import (
    line_margin,
    share,
    total,
    total_margin,
    sum_or_zero,
)
from tillroll.functions.retail import has_card, contains_keyword
from tillroll.operators.placement import estimate_key_load
from tillroll.operators.selection import (
    filter_by_period,
    filter_not_null,
    filter_by_id_range,
)
from tillroll.plans.defaults import REPORT_FORMATS, REPORT_KEYWORD, REPORT_PERIOD
from tillroll.plans.sales.weekly import SALES_TABLES
from tillroll.sources.warehouse import Source, read_table, read_tables


def receipt_line_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return receipts whose headers and lines do not reconcile, with the first ``problem`` found.

    The tables are unioned and aggregated per receipt rather than joined, so duplicates show up in
    the counts without causing join fan-out.
    """
    receipts, lines = read_tables(spark, source, "receipts", "receipt_lines")
    header_rows = receipts.selectExpr("txn_id", "true AS is_header", "revenue")
    line_rows = lines.selectExpr("txn_id", "false AS is_header", "revenue", "line_no")
    entries = filter_not_null(
        header_rows.unionByName(line_rows, allowMissingColumns=True), "txn_id"
    )
    regular, skewed = map(
        _aggregate_receipt_totals, estimate_key_load(entries, "txn_id").split(entries)
    )
    revenue_diff = col("header_revenue") - col("line_revenue")
    problem = (
        when(col("n_headers") == 0, "no_header")
        .when(col("n_lines") == 0, "no_lines")
        .when(col("n_headers") > 1, "repeated_header")
        .when(col("line_repeats"), "repeated_line")
        .when(revenue_diff.isNull(), "no_amount")
        .when(revenue_diff != 0, "amount_differs")
    )
    return (
        regular.union(skewed)
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
        .select(
            "txn_id",
            "problem",
            "n_headers",
            "n_lines",
            "header_revenue",
            "line_revenue",
        )
    )


def _aggregate_receipt_totals(entries: DataFrame) -> DataFrame:
    """Count and sum each receipt's headers and lines, and flag duplicate line numbers."""
    is_header = col("is_header")
    # Track line numbers in 64-bit bitmaps, so most receipts need only one row for all their lines.
    bitmap_bucket = coalesce(shiftright("line_no", 6), lit(0))
    n_distinct_lines = bit_count(bit_or(expr("shiftleft(1L, line_no & 63)")))
    return (
        entries.groupBy("txn_id", bitmap_bucket)
        .agg(
            count_if(is_header).alias("n_headers"),
            count_if(~is_header).alias("n_lines"),
            total(when(is_header, col("revenue"))).alias("header_revenue"),
            total(when(~is_header, col("revenue"))).alias("line_revenue"),
            (count("line_no") > n_distinct_lines).alias("line_repeats"),
        )
        .groupBy("txn_id")
        .agg(
            F.sum("n_headers").alias("n_headers"),
            F.sum("n_lines").alias("n_lines"),
            total("header_revenue").alias("header_revenue"),
            total("line_revenue").alias("line_revenue"),
            bool_or("line_repeats").alias("line_repeats"),
        )
    )


def sales_join_audit(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
    formats: Sequence[str] = REPORT_FORMATS,
) -> DataFrame:
    """Summarize the period's lines by their outcome in the weekly report's joins and filters.

    A line is counted, multiplied by a duplicate header, or dropped for the first reason that
    applies. Every line in the period has exactly one outcome.
    """
    lines, receipts, stores, products = read_tables(spark, source, *SALES_TABLES)
    in_formats = coalesce(col("store_format").isin(list(formats)), lit(False))
    drop_reason = (
        when(col("is_keyword").isNull(), "unknown_product")
        .when(~col("is_keyword"), "other_product")
        .when(col("in_formats").isNull(), "unknown_store")
        .when(~col("in_formats"), "other_format")
    )
    # Null out the id of lines excluded by a dimension so they are aggregated before the shuffle.
    join_key = when(col("dropped").isNull(), col("txn_id")).alias("txn_id")
    classified_lines = (
        filter_by_period(lines, period)
        .join(
            products.withColumn("is_keyword", contains_keyword(keyword)),
            "product_id",
            "left",
        )
        .join(stores.withColumn("in_formats", in_formats), "store_id", "left")
        .withColumn("dropped", drop_reason)
        .groupBy("dropped", join_key)
        .agg(count("*").alias("n_lines"), total().alias("revenue"))
    )
    header_counts = (
        filter_by_id_range(receipts, filter_by_period(lines, period))
        .groupBy("txn_id")
        .agg(
            count_if(period.holds()).alias("n_in_period"),
            count_if(period.holds() & has_card()).alias("n_with_card"),
        )
    )
    header_outcome = (
        when(col("n_in_period").isNull(), "no_header")
        .when(col("n_in_period") == 0, "header_outside")
        .when(col("n_with_card") == 0, "no_card")
        .when(col("n_with_card") > 1, "multiplied")
        .otherwise("counted")
    )
    return (
        classified_lines.join(header_counts, "txn_id", "left")
        .groupBy(coalesce("dropped", header_outcome).alias("outcome"))
        .agg(F.sum("n_lines").alias("n_lines"), total().alias("revenue"))
    )


def missing_cost_margin(
    spark: SparkSession, source: Source, *, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Estimate the margin missing from reports due to null costs, per category and week.

    Lines without a cost add revenue but no margin. ``missing_margin`` imputes it from the margin
    rate of the product's other lines in the period, falling back to the category's rate.
    """
    lines, products = read_tables(spark, source, "receipt_lines", "products")
    has_cost = col("cost").isNotNull()

    def margin_rate(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols)
        return share(F.sum("margin").over(window), F.sum("costed_revenue").over(window))

    rate = coalesce(
        margin_rate("category_l2", "product_id"), margin_rate("category_l2")
    )
    return (
        filter_by_period(lines, period)
        .groupBy("product_id", week_start())
        .agg(
            total_margin(line_margin()).alias("margin"),
            sum_or_zero(where=has_cost).alias("costed_revenue"),
            sum_or_zero(where=~has_cost).alias("uncosted_revenue"),
        )
        .join(products, "product_id")
        .withColumn("rate", rate)
        .groupBy("category_l2", "week_start")
        .agg(
            total_margin().alias("margin"),
            total("costed_revenue").alias("costed_revenue"),
            total("uncosted_revenue").alias("uncosted_revenue"),
            F.sum(col("uncosted_revenue") * col("rate")).alias("missing_margin"),
        )
    )


def late_arrival_report(
    spark: SparkSession, source: Source, *, due_days: int = 8
) -> DataFrame:
    """Show how much of each store's weekly revenue arrives after the week's report has run.

    The report runs ``due_days`` days after the week's Monday, at midnight.
    """
    load_date = to_date("loaded_at")
    is_late = datediff(load_date, week_start()) >= due_days
    return (
        filter_by_period(read_table(spark, source, "receipts"))
        .groupBy("store_id", week_start())
        .agg(
            count("*").alias("n_rows"),
            count_if(is_late).alias("n_late"),
            sum_or_zero().alias("revenue"),
            sum_or_zero(where=is_late).alias("late_revenue"),
            F.max(datediff(load_date, "txn_date")).alias("max_delay_days"),
        )
    )
