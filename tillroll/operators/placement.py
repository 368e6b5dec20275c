"""Join hints and partitioning for cases where Spark's size estimates are unreliable.

The planner knows the size of a stored table, but only guesses that of an aggregate or an
exploded array. These helpers measure the data instead and hold the library's only broadcast hint.
"""

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.sources.scratch import materialize_with_metric

WORD_BYTES = 8
ROWS_PER_TASK = 1_000_000
PROBES_PER_TASK = 200


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return _estimate_value_bytes(struct(*df.columns), df.schema)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its estimated in-memory size in bytes."""
    return materialize_with_metric(df, F.sum(estimate_row_bytes(df)))


def add_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join for ``df`` if ``n_bytes`` is within the session's broadcast threshold.

    Otherwise hint a sort-merge join, where adaptive query execution (AQE) can split skewed keys.
    """
    can_broadcast = n_bytes <= _get_broadcast_threshold(df.sparkSession)
    return broadcast(df) if can_broadcast else df.hint("merge")


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a size-based hint for joining it to a larger table.

    AQE cannot split a skewed key when the other side of the join comes directly from an
    aggregation on that key. Truncating the lineage here re-enables skew join handling.
    """
    return add_join_hint(*materialize_with_size(df))


def repartition_across_cores(
    df: DataFrame, *key_cols: str, min_tasks: int = 1
) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores.

    AQE coalesces partitions by byte size and would pack such rows into a single task.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, min_tasks), *key_cols)


def estimate_task_count(df: DataFrame, weight: int = 1) -> int:
    """Return enough tasks for at most ``ROWS_PER_TASK`` each, counting a row ``weight`` times."""
    return _task_count_for_rows(df.sparkSession, weight * df.count())


@dataclass(frozen=True)
class KeyLoad:
    """A partitioning plan for grouping by a high-cardinality, nearly unique key.

    Spark runs a partial aggregation before the shuffle, which for such a key keeps a whole input
    split in a hash table. To avoid this, rows are first repartitioned into fixed-size tasks. Only
    the few hot keys that would overload a task skip this step and are aggregated map-side as usual.
    """

    key: tuple[str, ...]
    n_tasks: int
    crowded_hashes: list[int]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys, repartitioned by key, and rows with hot keys."""
        is_hot_key = xxhash64(*self.key).isin(self.crowded_hashes)
        return df.filter(~is_hot_key).repartition(self.n_tasks, *self.key), df.filter(
            is_hot_key
        )


def estimate_key_load(df: DataFrame, *key_cols: str, weight: int = 1) -> KeyLoad:
    """Estimate the task count and hot keys from a sample, which only affects partitioning.

    Each row counts ``weight`` times, for tasks that hold it in several hash tables or sorts.
    """
    rows_per_task = ROWS_PER_TASK / weight
    sample_fraction = min(PROBES_PER_TASK / rows_per_task, 1.0)
    sampled_counts = (
        df.select(*key_cols)
        .sample(sample_fraction, seed=0)
        .groupBy(xxhash64(*key_cols).alias("hash"))
        .count()
    )
    hot_key_hash = when(col("count") > sample_fraction * rows_per_task / 4, col("hash"))
    n_sampled, hot_key_hashes = sampled_counts.agg(
        F.sum("count"), collect_list(hot_key_hash)
    ).first()
    return KeyLoad(
        key_cols,
        _task_count_for_rows(
            df.sparkSession, weight * (n_sampled or 0) / sample_fraction
        ),
        hot_key_hashes,
    )


def _task_count_for_rows(spark: SparkSession, n_rows: float) -> int:
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(WORD_BYTES),
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return WORD_BYTES + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0),
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
        return 2 * WORD_BYTES + coalesce(element_bytes, lit(0))
    if isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return lit(WORD_BYTES)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
