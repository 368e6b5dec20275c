"""Deterministic pseudorandom numbers derived from a seed and a key.

``rand(seed)`` depends on partitioning, so a rerun or a task retry may produce different values.
Hashing the row's key gives the same value regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tillroll.functions.columns import ColumnOrName


def seeded_hash(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a seeded 64-bit hash of the key. Sorting by it puts the keys in random order."""
    return xxhash64(lit(seed), *key_cols)


def uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a pseudorandom double in [0, 1) for the key."""
    return shiftrightunsigned(seeded_hash(seed, *key_cols), 11) / float(2**53)
