"""Sales rollups and trends over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    posexplode,
    struct,
    unix_date,
    when,
)

from tillroll.functions.dates import month_index, month_start, week_start
from tillroll.functions.money import (
    growth_rate,
    line_margin,
    share,
    total,
    total_margin,
    sum_or_zero,
)
from tillroll.functions.retail import has_card
from tillroll.operators.placement import estimate_key_load
from tillroll.operators.selection import filter_by_period, filter_not_null
from tillroll.sources.warehouse import Source, read_tables

ROLLUP_LEVELS = ("store_format", "region_name", "category_l2")


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue, margin, and receipt and product counts by format, region and category.

    ``depth`` is the number of dimensions a row is grouped by, with 0 for the grand total.
    Unmatched stores and products are grouped under null. Receipt and product counts are
    distinct counts, so they are not additive across rows.
    """
    lines, stores, products = read_tables(
        spark, source, "receipt_lines", "stores", "products"
    )
    regular_lines, skewed_lines = (
        subset.join(stores, "store_id", "left")
        .join(products, "product_id", "left")
        .select("txn_id", *ROLLUP_LEVELS, "product_id", "revenue", line_margin())
        for subset in estimate_key_load(lines, "txn_id").split(lines)
    )
    amount_aggs = total().alias("revenue"), total_margin().alias("margin")
    skewed_lines = skewed_lines.groupBy("txn_id", *ROLLUP_LEVELS, "product_id").agg(
        *amount_aggs
    )
    receipt_window = Window.partitionBy("txn_id").orderBy(*ROLLUP_LEVELS)
    previous_levels = lag(struct(*ROLLUP_LEVELS)).over(receipt_window).alias("previous")
    lines_with_previous = regular_lines.select("*", previous_levels).union(
        skewed_lines.select("*", previous_levels)
    )

    # Only one large shuffle is needed. Counting a receipt on its first line in each rollup group
    # makes the counts additive, so every depth is derived from a small per-product aggregate.
    depths = range(len(ROLLUP_LEVELS) + 1)
    first_line_flags = {
        f"first_{depth}": _is_first_receipt_line(ROLLUP_LEVELS[:depth])
        for depth in depths
    }
    product_totals = (
        lines_with_previous.withColumns(first_line_flags)
        .groupBy(*ROLLUP_LEVELS, "product_id")
        .agg(*amount_aggs, array(*map(count_if, first_line_flags)).alias("by_depth"))
    )
    grouping_cols = (
        when(col("depth") > i, col(name)) for i, name in enumerate(ROLLUP_LEVELS)
    )
    return (
        product_totals.select("*", posexplode("by_depth").alias("depth", "n_receipts"))
        .unionByName(
            spark.sql("SELECT 0 AS depth, 0L AS n_receipts"), allowMissingColumns=True
        )
        .groupBy("depth", *map(Column.alias, grouping_cols, ROLLUP_LEVELS))
        .agg(
            *amount_aggs,
            F.sum("n_receipts").alias("n_receipts"),
            count_distinct("product_id").alias("n_products"),
        )
    )


def _is_first_receipt_line(levels: tuple[str, ...]) -> Column:
    """Flag lines that have a receipt ID and no ``previous`` line with the same ``levels``."""
    matches_previous = col("previous").isNotNull()
    for name in levels:
        matches_previous &= col("previous")[name].eqNullSafe(col(name))
    return col("txn_id").isNotNull() & ~matches_previous


def category_weekly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute week-over-week and year-over-year (52-week) revenue growth per store and category.

    Weeks without sales have no row. Comparisons against them are null and do not fall back to
    an earlier week.
    """
    lines, products = read_tables(spark, source, "receipt_lines", "products")
    weekly_revenue = (
        filter_not_null(lines, "txn_date", "store_id")
        .join(products, "product_id")
        .groupBy("store_id", "category_l2", week_start())
        .agg(total().alias("revenue"))
    )
    date_window = Window.partitionBy("store_id", "category_l2").orderBy(
        unix_date("week_start")
    )

    def lag_revenue(weeks: int) -> Column:
        return F.max("revenue").over(date_window.rangeBetween(-7 * weeks, -7 * weeks))

    return weekly_revenue.withColumns(
        {"prev_week": lag_revenue(1), "prev_year": lag_revenue(52)}
    ).select(
        "*",
        growth_rate("revenue", "prev_week").alias("week_growth"),
        growth_rate("revenue", "prev_year").alias("year_growth"),
    )


def like_for_like_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly year-over-year growth per region, excluding store openings and closures.

    Both sides of the comparison include only stores with a receipt in both months.
    """
    receipts, stores = read_tables(spark, source, "receipts", "stores")
    year_ago_window = (
        Window.partitionBy("store_id")
        .orderBy(month_index("month"))
        .rangeBetween(-12, -12)
    )
    return (
        filter_by_period(receipts)
        .groupBy("store_id", month_start())
        .agg(sum_or_zero().alias("revenue"))
        .withColumn("revenue_year_ago", F.max("revenue").over(year_ago_window))
        .filter(col("revenue_year_ago").isNotNull())
        .join(stores, "store_id")
        .groupBy("region_name", "month")
        .agg(
            count("*").alias("n_stores"),
            total().alias("revenue"),
            total("revenue_year_ago").alias("revenue_year_ago"),
        )
        .withColumn("growth", growth_rate("revenue", "revenue_year_ago"))
    )


def loyalty_share_weekly(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the loyalty card share of sales by format, region and week.

    Card-based reports cover only this share of sales.
    """
    receipts, stores = read_tables(spark, source, "receipts", "stores")
    return (
        filter_by_period(receipts)
        .join(stores, "store_id")
        .groupBy("store_format", "region_name", week_start())
        .agg(
            count("*").alias("n_receipts"),
            count_if(has_card()).alias("n_card_receipts"),
            count_distinct(when(has_card(), col("card_no"))).alias("n_cards"),
            sum_or_zero().alias("revenue"),
            sum_or_zero(where=has_card()).alias("card_revenue"),
        )
        .withColumn("card_share", share("card_revenue", "revenue"))
    )
