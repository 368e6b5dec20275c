"""Ranks the values of an entity, such as a card's stores, by frequency.

Rows are aggregated per entity and value before ranking to limit skew: even a card with a third
of all receipts sends only one row per distinct value to its task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    row_number,
    struct,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column


def count_visits(
    receipts: DataFrame, entity_col: str, value_col: ColumnOrName
) -> DataFrame:
    """Count the rows with a non-null receipt id per entity and value, as ``visit_cnt``."""
    return receipts.groupBy(entity_col, value_col).agg(
        count("txn_id").alias("visit_cnt")
    )


def rank_values(
    counts: DataFrame, entity_col: str, value_col: str, count_col: str, rank_col: str
) -> DataFrame:
    """Rank each entity's values from 1 by descending count, then ascending value, nulls last."""
    window = Window.partitionBy(entity_col).orderBy(
        desc(count_col), asc_nulls_last(value_col)
    )
    return counts.withColumn(rank_col, row_number().over(window))


def most_frequent(value_col: ColumnOrName, count_col: ColumnOrName) -> Column:
    """Aggregate to the value that ``rank_values`` ranks first, ignoring rows with a null count."""
    value_col = as_column(value_col)
    count_col = as_column(count_col)
    sort_key = struct(
        (-count_col).alias("rarity"),
        value_col.isNull().alias("empty"),
        value_col.alias("value"),
    )
    return F.min(when(count_col.isNotNull(), sort_key))["value"]


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so a large group sends
    at most ``n`` rows from each input partition.
    """
    ranked = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )
    return ranked.filter(col(rank_col) <= n)
