"""Global row numbers and running totals without moving all rows to a single partition.

Rows are range-partitioned by the sort key. Each partition computes its local result and then adds
the total of the preceding partitions, which is a single offset per partition.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillroll.functions.columns import ColumnOrName
from tillroll.operators.placement import materialize_with_size
from tillroll.sources.scratch import materialize

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def add_row_positions(df: DataFrame, *order_by: ColumnOrName) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``position``, and the row count.

    ``order_by`` must define an order without ties.
    """
    return add_row_positions_with_size(df, *order_by)[:2]


def add_row_positions_with_size(
    df: DataFrame, *order_by: ColumnOrName
) -> tuple[DataFrame, int, int]:
    """Like ``add_row_positions``, but also return the estimated in-memory size in bytes."""
    partitioned, n_bytes = materialize_with_size(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_offset, n_rows = _compute_range_offsets(partitioned, lit(1))
    position = partition_offset + col("_row").bitwiseAND(_ROW_OFFSET_MASK)
    return (
        partitioned.withColumn("position", position).drop("_range", "_row"),
        n_rows,
        n_bytes,
    )


def add_cumulative_weight(
    df: DataFrame, weight_col: str, *order_by: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``weight_before``, the sum of preceding integer weights, and the total."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_offset, total_weight = _compute_range_offsets(
        partitioned, col(weight_col)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    weight_before = (
        partition_offset + F.sum(weight_col).over(running_window) - col(weight_col)
    )
    return (
        partitioned.withColumn("weight_before", weight_before).drop("_range"),
        total_weight,
    )


def _compute_range_offsets(
    partitioned: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Return a column with the total weight of all preceding partitions, and the grand total."""
    partition_weights = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_weights = (
        partition_weights.get(index, 0)
        for index in range(max(partition_weights, default=0) + 1)
    )
    offsets = list(accumulate(ordered_weights, initial=0))
    offset_lookup = from_json(lit(str(offsets)), "array<bigint>")
    return offset_lookup[col("_range")], offsets[-1]
