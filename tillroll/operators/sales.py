"""Join receipt lines to their headers and aggregate by store, category and week.

A line counts once per header row of its receipt. Headers are pre-aggregated and each line is
weighted by the header count, so a receipt id duplicated on both sides never causes a
many-to-many join. Category names are added after that join to keep the shuffled rows narrow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    sort_array,
)

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.money import line_margin, total, total_margin
from tillroll.functions.retail import channel_label
from tillroll.operators.placement import estimate_key_load
from tillroll.operators.selection import filter_not_null

# One task runs the partial and final line counts per receipt, the header join and the card sum.
STEPS_PER_LINE = 4


def count_headers(receipts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Count header rows as ``copies``, grouped by receipt id and ``columns``."""
    return (
        filter_not_null(receipts, "txn_id")
        .groupBy("txn_id", *columns)
        .agg(count("*").alias("copies"))
    )


def select_sales_lines(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Select ids, revenue and margin from the lines matching the given stores and products."""
    return (
        filter_not_null(lines, "txn_id")
        .join(products, "product_id", "left_semi")
        .join(stores, "store_id", "left_semi")
        .select("txn_id", "store_id", "product_id", "revenue", line_margin())
    )


def weight_by_header_count(lines: DataFrame, header_counts: DataFrame) -> DataFrame:
    """Join ``select_sales_lines`` output to header counts and scale amounts by ``copies``."""
    weighted_amounts = {
        name: col(name) * col("copies") for name in ("revenue", "margin")
    }
    return lines.join(header_counts, "txn_id").withColumns(weighted_amounts)


def add_report_dimensions(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the report's ``shop_type``, ``plant`` (store id) and ``ui2_name`` (level-2 category)."""
    return (
        sales.join(stores.select("store_id", channel_label()), "store_id")
        .join(products.drop("category_l4"), "product_id")
        .withColumnsRenamed({"store_id": "plant", "category_l2": "ui2_name"})
    )


def aggregate_category_sales(
    enriched_sales: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate weighted lines into revenue, distinct products and margin per report group."""
    return enriched_sales.groupBy(*group_cols).agg(
        total().alias("total_rto"),
        count_distinct("product_id").alias("total_traffic"),
        total_margin().alias("front_marginality"),
    )


def count_card_category_lines(
    lines: DataFrame, receipts: DataFrame, products: DataFrame
) -> DataFrame:
    """Count lines (``n_lines``) per card and level-2 category; unknown products get a null one.

    Lines are partitioned by receipt id once, and both the count and the join reuse that
    partitioning. Categories are dictionary-encoded as integers to reduce shuffle size.
    """
    categories = products.agg(sort_array(collect_set("category_l2"))).scalar()
    category_index = (
        array_position(categories, col("category_l2")).cast("int").alias("position")
    )
    category_name = element_at(categories, col("position")).alias("category_l2")
    encoded_lines = (
        filter_not_null(lines, "txn_id")
        .join(products.select("product_id", category_index), "product_id", "left")
        .select("txn_id", "position")
    )
    txn_ids = filter_not_null(
        lines.select("txn_id").union(receipts.select("txn_id")), "txn_id"
    )
    key_load = estimate_key_load(txn_ids, "txn_id", weight=STEPS_PER_LINE)
    counts, skewed_counts = (
        df.groupBy(*encoded_lines.columns).count()
        for df in key_load.split(encoded_lines)
    )
    headers, skewed_headers = key_load.split(count_headers(receipts, "card_no"))
    # With skewed keys split off, each partition's headers fit in a hash table at any input size.
    return (
        counts.join(headers.hint("shuffle_hash"), "txn_id")
        .union(skewed_counts.join(skewed_headers, "txn_id"))
        .groupBy("card_no", "position")
        .agg(F.sum(col("count") * col("copies")).alias("n_lines"))
        .select("card_no", category_name, "n_lines")
    )
