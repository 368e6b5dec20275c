"""Level-wise frequent itemset mining using aggregations and joins.

MLlib's FP-growth builds one in-memory tree from all baskets of an item in a single task, which
fails for an item that is in a third of them. Here baskets are not shuffled by item; counts are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from tillroll.operators.placement import add_join_hint, materialize_with_size
from tillroll.sources.scratch import stage


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return all sets of two or more ``items`` that occur in ``n_baskets >= min_baskets`` baskets.

    A basket's ``items`` must be distinct, ascending integers. Each iteration has one row per
    frequent itemset and basket containing it: ``stem`` is the id of that prefix, and ``tail`` is
    the basket's remaining suffix. Only suffix items can extend the itemset, so the search is
    fastest when rare items sort first.
    """
    suffixes = _explode_tails(baskets.select(col("items").alias("tail"))).toDF(
        "stem", "tail"
    )
    pairs = _count_frequent_extensions(suffixes, min_baskets).withColumn(
        "items", array("stem", "item")
    )
    itemsets, n_bytes = _materialize_with_ids(pairs)
    all_itemsets = itemsets
    while n_bytes:
        extensions = add_join_hint(itemsets.select("stem", "item", "id"), n_bytes)
        suffixes = stage(
            _explode_tails(suffixes)
            .join(extensions, ["stem", "item"])
            .select("id", "tail")
        )
        suffixes = suffixes.toDF("stem", "tail")
        itemsets, n_bytes = _materialize_with_ids(
            _count_frequent_extensions(suffixes, min_baskets)
            .join(itemsets.select(col("id").alias("stem"), "items"), "stem")
            .withColumn("items", array_append("items", col("item")))
        )
        all_itemsets = all_itemsets.unionByName(itemsets)
    return all_itemsets.select("items", "n_baskets")


def _explode_tails(df: DataFrame) -> DataFrame:
    """Emit a row for each ``item`` of ``tail`` except the last, with its suffix as the new tail."""
    other_cols = [name for name in df.columns if name != "tail"]
    leading_items = F.slice("tail", 1, greatest(size("tail") - 1, lit(0)))
    return df.select("*", posexplode(leading_items).alias("index", "item")).select(
        *other_cols,
        "item",
        F.slice("tail", col("index") + 2, size("tail")).alias("tail")
    )


def _count_frequent_extensions(suffixes: DataFrame, min_baskets: int) -> DataFrame:
    return (
        suffixes.select("stem", explode("tail").alias("item"))
        .groupBy("stem", "item")
        .agg(count("*").alias("n_baskets"))
        .filter(col("n_baskets") >= min_baskets)
    )


def _materialize_with_ids(itemsets: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_size(
        itemsets.withColumn("id", monotonically_increasing_id())
    )
