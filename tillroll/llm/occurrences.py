"""Find the first occurrence of every duplicate key in a single sorted pass.

Rows are range-partitioned and sorted by the key, then by all other columns. Partitioning on the
full row avoids skew: a key with a third of the rows is spread over a third of the tasks. Each task
streams its batches and resolves the keys that are fully contained in a batch. The first and last
key of a batch may continue in other batches, so only these boundary keys need an aggregation and
a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tillroll.sources.scratch import stage


def find_first_occurrences(
    df: DataFrame, key_col: str, holder_col: str, min_holders: int = 2
) -> DataFrame:
    """Return rows whose key occurs with at least ``min_holders`` distinct ``holder_col`` values.

    Adds ``n_holders``, the distinct count, and ``first``, a struct of the non-key columns of the
    key's first row when sorted by those columns. That sort order must keep rows with the same
    ``holder_col`` value contiguous, and the columns must not contain nulls.
    """
    sort_cols = [name for name in df.columns if name != key_col]
    schema = StructType([*df.schema]).add("first", df.select(*sort_cols).schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _aggregate_batch(batch, key_col, holder_col, min_holders)

    aggregated = stage(
        df.repartitionByRange(key_col, *sort_cols)
        .sortWithinPartitions(key_col, *sort_cols)
        .mapInArrow(aggregate_partition, schema.add("n_holders", "long"))
    )
    boundary_rows = aggregated.filter(col("n_holders").isNull())
    first = F.min("first").alias("first")
    by_holder = boundary_rows.groupBy(key_col, holder_col).agg(first)
    boundary_keys = by_holder.groupBy(key_col).agg(first, count("*").alias("n_holders"))
    resolved_boundary_rows = boundary_rows.select(*df.columns).join(
        stage(boundary_keys), key_col
    )
    return aggregated.unionByName(resolved_boundary_rows).filter(
        col("n_holders") >= min_holders
    )


def _aggregate_batch(
    batch: pa.RecordBatch, key_col: str, holder_col: str, min_holders: int
) -> pa.RecordBatch:
    """Return the rows of duplicate keys and boundary keys, with null ``n_holders`` for the latter."""
    is_new_key = _key_change_mask(batch[key_col])
    run_starts = np.flatnonzero(is_new_key)
    run_ids = np.cumsum(is_new_key) - 1
    n_holders = np.add.reduceat(
        is_new_key | _key_change_mask(batch[holder_col]), run_starts, dtype=np.int64
    )[run_ids]
    is_boundary = (run_ids == 0) | (run_ids == run_ids[-1])
    keep_indices = np.flatnonzero(is_boundary | (n_holders >= min_holders))
    first_rows = batch.drop_columns(key_col).take(run_starts[run_ids[keep_indices]])
    return (
        batch.take(keep_indices)
        .append_column("first", first_rows.to_struct_array())
        .append_column(
            "n_holders",
            pa.array(n_holders[keep_indices], mask=is_boundary[keep_indices]),
        )
    )


def _key_change_mask(values: pa.Array) -> np.ndarray:
    differs = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[True], differs])
