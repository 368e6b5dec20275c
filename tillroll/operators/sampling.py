"""Exact-size random sampling that is deterministic per seed, regardless of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.functions.chance import seeded_hash
from tillroll.operators.frequency import top_n_per_group
from tillroll.operators.ordering import add_row_positions
from tillroll.operators.placement import prepare_lookup_table


def draw_positions(replicates: DataFrame, size: Column, key: Column) -> DataFrame:
    """Add ``drawn``, a uniform sample of ``size`` distinct pool positions in random order.

    ``key`` seeds each row's sample. Positions are sampled with replacement and deduplicated, so
    the cost scales with the sample size rather than the pool size. This can yield too few only
    when the pool is barely larger than the sample; the fallback is to permute the whole pool.
    """
    pool_start = col("pool")
    pool_size = col("pool_size")
    candidates = transform(
        sequence(lit(1), 2 * size + 16),
        lambda attempt: pool_start + pmod(xxhash64("_key", attempt), pool_size),
    )
    hashed_positions = transform(
        sequence(lit(1), pool_size),
        lambda n: struct(
            xxhash64("_key", -n).alias("lot"), (pool_start + n - 1).alias("position")
        ),
    )
    random_positions = when(F.size("_tries") >= size, col("_tries")).otherwise(
        sort_array(hashed_positions)["position"]
    )
    return (
        replicates.withColumn("_key", key)
        .withColumn("_tries", array_distinct(candidates))
        .withColumn("drawn", F.slice(random_positions, 1, size))
        .drop("_key", "_tries")
    )


def sample_per_group(
    df: DataFrame, group_col: str, unit_col: str, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` distinct units per group, numbered by ``slot``, with ``frame_size``."""
    units = df.select(group_col, unit_col).distinct()
    group_sizes = units.groupBy(group_col).agg(count("*").alias("frame_size"))
    return top_n_per_group(
        units,
        [group_col],
        [seeded_hash(seed, group_col, unit_col), unit_col],
        n,
        "slot",
    ).join(group_sizes, group_col)


def assign_stratified_arms(
    units: DataFrame, unit_col: str, stratum_col: str, seed: int
) -> DataFrame:
    """Add ``arm`` (1 or 2) so that arm sizes differ by at most one unit within each stratum.

    Units in each stratum are randomly ordered and assigned round-robin from a random starting
    arm. The ordering uses a range-partitioned sort, so a stratum may span any number of tasks.
    """
    indexed_df, _ = add_row_positions(
        units, stratum_col, seeded_hash(seed, stratum_col, unit_col), unit_col
    )
    stratum_starts = prepare_lookup_table(
        indexed_df.groupBy(stratum_col).agg(F.min("position").alias("start"))
    )
    offset = (
        col("position") - col("start") + pmod(seeded_hash(seed, stratum_col), lit(2))
    )
    arm = (offset % 2 + 1).cast("int")
    return indexed_df.join(stratum_starts, stratum_col).select(
        *units.columns, arm.alias("arm")
    )
