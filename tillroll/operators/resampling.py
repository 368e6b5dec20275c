"""Compute randomly weighted sums for many replicates in a single pass.

Each row's weights are derived from its own random key, so tasks need no coordination and the
result is independent of partitioning. Rows are never duplicated per replicate: each batch is
reduced to partial sums by matrix multiplication, and only those sums are shuffled.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probability mass functions over the weights 0, 1, 2, ...
BERNOULLI_PMF = (0.5, 0.5)
POISSON_PMF = tuple(math.exp(-1) / math.factorial(weight) for weight in range(12))

ROWS_PER_CHUNK = 512


def compute_resampled_sums(
    df: DataFrame,
    by: Sequence[str],
    values: Mapping[str, Column],
    key: Column,
    chances: Sequence[float],
    replicates: int,
) -> DataFrame:
    """Compute the weighted sum of each named value per group and ``replicate``.

    Each row gets an independent weight per replicate, sampled from the distribution ``chances``
    and seeded by its 64-bit ``key``. ``BERNOULLI_PMF`` selects a random half of the rows;
    ``POISSON_PMF`` gives a bootstrap resample.
    """
    value_cols = list(values)
    weight_lookup = np.searchsorted(
        np.cumsum(chances), (np.arange(2**16) + 0.5) / 2**16
    )
    weight_lookup = weight_lookup.astype(np.uint8)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            matrix = np.stack([batch[name].to_numpy() for name in value_cols])
            for indices in _get_group_indices(batch, by):
                sums = np.zeros((len(value_cols), replicates))
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) / ROWS_PER_CHUNK)
                ):
                    sums += (
                        matrix[:, chunk]
                        @ weight_lookup[
                            _generate_random_uint16(keys[chunk], replicates)
                        ]
                    )
                group_keys = {
                    name: batch[name].take(np.full(replicates, indices[0]))
                    for name in by
                }
                yield pa.record_batch(
                    group_keys
                    | {"replicate": np.arange(replicates)}
                    | dict(zip(value_cols, sums))
                )

    value_exprs = [value.cast("double").alias(name) for name, value in values.items()]
    keyed_df = df.select(*by, key.alias("key"), *value_exprs)
    return (
        keyed_df.mapInArrow(
            sum_batches, keyed_df.withColumnRenamed("key", "replicate").schema
        )
        .groupBy(*by, "replicate")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )


def _get_group_indices(batch: pa.RecordBatch, by: Sequence[str]) -> list[np.ndarray]:
    """Return the row indices of each group in the batch."""
    row_indices = np.arange(batch.num_rows)
    if not by:
        return [row_indices]
    table = pa.table({name: batch[name] for name in by} | {"row": row_indices})
    index_lists = table.group_by(list(by), use_threads=False).aggregate(
        [("row", "list")]
    )["row_list"]
    return [indices.values.to_numpy() for indices in index_lists]


def _generate_random_uint16(keys: np.ndarray, n: int) -> np.ndarray:
    """Generate ``n`` random 16-bit integers per key, using SplitMix64 seeded with that key."""
    steps = np.arange(1, math.ceil(n / 4) + 1, dtype=np.uint64)
    state = keys[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (state ^ (state >> 31)).view(np.uint16)[:, :n]
