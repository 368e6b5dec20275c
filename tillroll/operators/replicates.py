"""Sample A/A replicates (pairs of untreated groups) and measure their differences.

Each replicate is one row, so all methods, sizes, iterations and pools run in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from tillroll.functions.chance import seeded_hash
from tillroll.functions.columns import ColumnOrName
from tillroll.functions.vectors import vector_sum
from tillroll.operators.matching import match_nearest
from tillroll.operators.placement import repartition_across_cores
from tillroll.operators.sampling import draw_positions
from tillroll.operators.units import Units

METHODS = ("random", "nearest")


@dataclass(frozen=True)
class ReplicateDesign:
    """Sampling configuration: seed, iteration count, group sizes and control selection methods."""

    seed: int
    iterations: int
    sizes: tuple[int, ...]
    methods: tuple[str, ...] = METHODS

    def __post_init__(self) -> None:
        for method in self.methods:
            if method not in METHODS:
                raise ValueError(
                    f"unknown method {method!r}; choose from {', '.join(METHODS)}"
                )
        if not self.methods or self.iterations < 1 or min(self.sizes, default=0) < 1:
            raise ValueError(
                "a design needs a method, an iteration and positive group sizes"
            )

    def sizes_beyond(self, n_units: int) -> list[int]:
        """Return the sizes too large to form two disjoint groups from ``n_units`` units."""
        return sorted({size for size in self.sizes if 2 * size > n_units})


def draw_groups(
    units: Units, design: ReplicateDesign, method: str, n_groups: int = 1
) -> DataFrame:
    """Sample ``n_groups * k`` units for each pool, feasible group size ``k`` and ``iteration``.

    ``drawn`` holds the sampled positions in random order; ``members`` holds the first ``k``,
    sorted ascending.
    """
    iterations = sequence(lit(0), lit(design.iterations - 1).cast("bigint"))
    grid = (
        units.pools()
        .withColumn("k", explode(lit(sorted(set(design.sizes)))))
        .filter(2 * col("k") <= col("pool_size"))
        .select(
            "*", lit(method).alias("method"), explode(iterations).alias("iteration")
        )
    )
    sampled_df = draw_positions(
        repartition_across_cores(grid, "k", "iteration"),
        size=n_groups * col("k"),
        key=seeded_hash(design.seed, "method", "k", "iteration"),
    )
    return sampled_df.withColumn("members", sort_array(F.slice("drawn", 1, col("k"))))


def draw_random_replicates(units: Units, design: ReplicateDesign) -> DataFrame:
    """Sample replicates whose ``members`` and ``controls`` are two disjoint random groups."""
    controls = sort_array(F.slice("drawn", col("k") + 1, col("k")))
    return (
        draw_groups(units, design, "random", 2)
        .withColumn("controls", controls)
        .drop("drawn")
    )


def draw_nearest_replicates(units: Units, design: ReplicateDesign) -> DataFrame:
    """Sample replicates with random ``members`` and nearest-neighbour matched ``controls``."""
    max_group_size = max(
        set(design.sizes).difference(design.sizes_beyond(units.count)), default=1
    )
    return match_nearest(
        draw_groups(units, design, "nearest").drop("drawn"), units, max_group_size
    )


def draw_replicates(units: Units, design: ReplicateDesign) -> DataFrame:
    """Sample replicates for every method in the design and union the results."""
    samplers = {"random": draw_random_replicates, "nearest": draw_nearest_replicates}
    replicate_dfs = [
        samplers[method](units, design) for method in dict.fromkeys(design.methods)
    ]
    return reduce(DataFrame.unionByName, replicate_dfs)


def explode_arm_assignments(replicates: DataFrame) -> DataFrame:
    """Explode replicates to one row per unit: ``arm`` (1 or 2), 1-based ``slot``, ``position``."""
    key_cols = [
        name for name in replicates.columns if name not in ("members", "controls")
    ]
    return (
        replicates.select(
            *key_cols, posexplode(array("members", "controls")).alias("arm", "group")
        )
        .select(*key_cols, "arm", posexplode("group").alias("slot", "position"))
        .withColumns({"arm": col("arm") + 1, "slot": col("slot") + 1})
    )


def compare_groups(
    replicates: DataFrame, units: Units, **spans: ColumnOrName
) -> DataFrame:
    """Return each replicate's sorted ids (``group1``, ``group2``) and differences in means.

    ``spans`` maps output column names to slices of the series. Each output column holds the
    mean of group 1 over that slice minus the mean of group 2, and ``<name>_level`` holds the
    mean of group 1.
    """
    key_cols = [
        name for name in replicates.columns if name not in ("members", "controls")
    ]
    span_stats = {
        name: struct(vector_sum(span).alias("sum"), F.size(span).alias("length"))
        for name, span in spans.items()
    }
    assignments = units.attach(
        explode_arm_assignments(replicates), "position", unit="unit", **span_stats
    )
    is_group1 = col("arm") == 1

    def collect_ids(in_group: Column) -> Column:
        return sort_array(collect_list(when(in_group, col("unit"))))

    def compare_means(name: str) -> tuple[Column, Column]:
        group1_sum, length = (
            F.sum(when(is_group1, col(name)[field])) for field in ("sum", "length")
        )
        group2_sum = F.sum(when(~is_group1, col(name)["sum"]))
        return ((group1_sum - group2_sum) / length).alias(name), (
            group1_sum / length
        ).alias(f"{name}_level")

    return assignments.groupBy(*key_cols).agg(
        collect_ids(is_group1).alias("group1"),
        collect_ids(~is_group1).alias("group2"),
        *(agg_expr for name in spans for agg_expr in compare_means(name)),
    )


def summarise_differences(differences: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` and population ``std`` of ``diff`` for each group of replicates."""
    return differences.groupBy(*by).agg(
        avg("diff").alias("mean"), stddev_pop("diff").alias("std")
    )
