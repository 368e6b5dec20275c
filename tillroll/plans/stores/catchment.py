"""Customer overlap between stores, which can cause spillover effects in experiments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll.functions.dates import Period
from tillroll.functions.money import safe_divide
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import (
    GroupedItems,
    find_frequent_pairs,
    collect_group_items,
)
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import filter_card_receipts
from tillroll.plans.defaults import LOYALTY_YEAR
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_table


def store_customer_overlap(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    min_shared: int = 3,
) -> DataFrame:
    """Count shared loyalty cards per store pair, keeping pairs with at least ``min_shared``.

    ``jaccard`` is the number of shared cards divided by the number seen in either store.
    """
    return find_frequent_pairs(
        _load_stores_by_card(spark, source, period), min_shared
    ).select(
        col("a").alias("store_a"),
        col("b").alias("store_b"),
        "n_shared",
        "n_a",
        "n_b",
        _jaccard_similarity().alias("jaccard"),
    )


def store_catchment_groups(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    min_shared: int = 3,
    min_jaccard: float = 0.1,
) -> DataFrame:
    """Group stores by customer overlap so each group can be assigned to one experiment arm.

    Two stores are connected if they share at least ``min_shared`` cards and their Jaccard
    similarity is at least ``min_jaccard``. Each group is a connected component, identified by
    its lowest store ID.
    """
    stores_by_card = _load_stores_by_card(spark, source, period)
    edges = find_frequent_pairs(stores_by_card, min_shared).filter(
        _jaccard_similarity() >= min_jaccard
    )
    nodes = stores_by_card.items().select(col("item").alias("node")).distinct()
    groups = materialize(
        connected_components(nodes, edges).toDF("store_id", "group_id")
    )
    group_sizes = prepare_lookup_table(
        groups.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    return groups.join(group_sizes, "group_id").select(
        "store_id", "group_id", "group_size"
    )


def _load_stores_by_card(
    spark: SparkSession, source: Source, period: Period
) -> GroupedItems:
    receipts = filter_card_receipts(read_table(spark, source, "receipts"), period)
    return collect_group_items(receipts, "card_no", "store_id")


def _jaccard_similarity() -> Column:
    return safe_divide("n_shared", col("n_a") + col("n_b") - col("n_shared"))
