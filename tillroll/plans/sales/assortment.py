"""Product revenue rankings and ABC analysis per store.

Lines are aggregated by store and product first, so even for the largest store a window partition
has at most one row per product.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tillroll.functions.dates import Period, month_start
from tillroll.functions.money import (
    line_margin,
    safe_divide,
    share,
    total,
    total_margin,
)
from tillroll.operators.frequency import top_n_per_group
from tillroll.operators.placement import estimate_key_load
from tillroll.operators.selection import filter_by_period, filter_not_null
from tillroll.plans.defaults import LOYALTY_YEAR
from tillroll.sources.warehouse import Source, read_table

STORE_MONTH_KEY = ("store_id", "month")
# Fewer lines fit per task, as it holds wide decimal sums in two hash tables, a sort and a window.
LINE_WEIGHT = 8


def top_products_per_store(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Return the top products by revenue per store and month, with their revenue share.

    Revenue is net of returns, and ties are broken by the lowest product id.
    """
    lines = read_table(spark, source, "receipt_lines")
    sales_lines = filter_not_null(
        lines, "txn_date", "store_id", "product_id", "revenue"
    ).select("store_id", month_start(), "product_id", "revenue")
    # Partitioning by store and month lets the aggregation and ranking run without another shuffle.
    key_load = estimate_key_load(
        lines.select("store_id", month_start()), *STORE_MONTH_KEY, weight=LINE_WEIGHT
    )
    regular, skewed = (
        _rank_top_products(df, top) for df in key_load.split(sales_lines)
    )
    return regular.union(skewed)


def _rank_top_products(sales_lines: DataFrame, top: int) -> DataFrame:
    rank_order = [desc("revenue"), "product_id"]
    # Use the same ordering for the total and the ranking so that they share one sort.
    store_month_window = (
        Window.partitionBy(*STORE_MONTH_KEY)
        .orderBy(*rank_order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sales = (
        sales_lines.groupBy(*STORE_MONTH_KEY, "product_id")
        .agg(total().alias("revenue"))
        .withColumn("whole", F.sum("revenue").over(store_month_window))
    )
    return top_n_per_group(
        sales, STORE_MONTH_KEY, rank_order, top, "product_rank"
    ).select(
        *STORE_MONTH_KEY,
        "product_rank",
        "product_id",
        "revenue",
        share("revenue", "whole").alias("share"),
    )


def product_abc_classes(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Classify each store's products as A, B or C by cumulative revenue share, with their margin.

    A product is A if higher-ranked products account for less than ``a_percent`` of the store's
    revenue, B if less than ``b_percent``, and C otherwise. Products without positive revenue are
    excluded.
    """
    lines = filter_by_period(read_table(spark, source, "receipt_lines"), period)
    sales = (
        filter_not_null(lines, "store_id", "product_id")
        .groupBy("store_id", "product_id")
        .agg(total().alias("revenue"), total_margin(line_margin()).alias("margin"))
        .filter(col("revenue") > 0)
    )
    rank_window = Window.partitionBy("store_id").orderBy(desc("revenue"), "product_id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    running_total = F.sum("revenue").over(
        rank_window.rowsBetween(start, Window.currentRow)
    )
    store_total = F.sum("revenue").over(rank_window.rowsBetween(start, end))
    scaled_prior_total = (col("so_far") - col("revenue")) * 100
    return sales.withColumns({"so_far": running_total, "whole": store_total}).select(
        *sales.columns,
        safe_divide("so_far", "whole").alias("cum_share"),
        when(scaled_prior_total < col("whole") * a_percent, "A")
        .when(scaled_prior_total < col("whole") * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
