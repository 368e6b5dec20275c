"""Greedy one-to-one matching of test units to their nearest controls.

Matching is sequential within a group but independent between groups. The neighbour search runs
once for all groups, and each group then folds over the candidate lists of its own members.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    arrays_zip,
    col,
    collect_list,
    count_if,
    exists,
    explode_outer,
    get,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillroll.functions.vectors import distance
from tillroll.operators.neighbours import find_nearest_neighbours
from tillroll.operators.placement import WORD_BYTES, add_join_hint
from tillroll.operators.units import Units
from tillroll.sources.scratch import materialize_with_metric

# First-pass neighbour count: low if a group is a tiny fraction of all units, higher otherwise.
SPARSE_CANDIDATE_DEPTH = 8
DENSE_CANDIDATE_DEPTH = 48
SPARSE_RATIO = 50


def match_nearest(
    groups: DataFrame, units: Units, largest: int, short_list: int | None = None
) -> DataFrame:
    """Add ``controls`` to groups whose ``members`` hold at most ``largest`` ascending positions.

    Each member in turn is matched to the nearest unit that is neither a member nor already
    assigned; ties go to the lowest position. ``controls`` is aligned with ``members`` and holds
    null once the pool is exhausted. The other columns of ``groups`` must uniquely identify a group.

    In a group of ``k``, at most ``k - 1`` members and ``k - 1`` assigned units can rank ahead of a
    member's control, so ``2k - 1`` neighbours always suffice. Far fewer are usually needed: all
    groups first try ``short_list`` neighbours, and only those that run out of candidates are
    retried at full depth.
    """
    full_depth = max(1, min(2 * largest - 1, units.count - 1))
    if short_list is None:
        short_list = (
            SPARSE_CANDIDATE_DEPTH
            if units.count >= SPARSE_RATIO * largest
            else DENSE_CANDIDATE_DEPTH
        )
    if full_depth <= 2 * short_list:
        return _match_at_depth(groups, units, full_depth)
    has_unmatched = exists("controls", lambda control: control.isNull())
    first_pass = _match_at_depth(groups, units, short_list).withColumn(
        "_ran_out", has_unmatched
    )
    first_pass, n_incomplete = materialize_with_metric(first_pass, count_if("_ran_out"))
    complete_groups = first_pass.filter("NOT _ran_out").drop("_ran_out")
    if n_incomplete == 0:
        return complete_groups
    incomplete_groups = first_pass.filter("_ran_out").drop("controls", "_ran_out")
    return complete_groups.unionByName(
        _match_at_depth(incomplete_groups, units, full_depth)
    )


def explode_matched_pairs(matched: DataFrame, units: Units) -> DataFrame:
    """Return a row per member: one-based ``slot``, ``unit`` and ``control`` ids, ``distance``."""
    key_cols = [name for name in matched.columns if name not in ("members", "controls")]
    pairs = matched.select(
        *key_cols, posexplode(arrays_zip("members", "controls")).alias("index", "seat")
    ).select(*key_cols, (col("index") + 1).alias("slot"), "seat.*")
    pairs = units.attach(pairs, "members", unit="unit", own="series")
    pairs = units.attach(pairs, "controls", control="unit", other="series")
    return pairs.select(
        *key_cols, "slot", "unit", "control", distance("own", "other").alias("distance")
    )


def _match_at_depth(groups: DataFrame, units: Units, depth: int) -> DataFrame:
    key_cols = [name for name in groups.columns if name != "members"]
    members = groups.select(
        *key_cols,
        size("members").alias("_size"),
        explode_outer("members").alias("position"),
    )
    neighbour_lists = find_nearest_neighbours(
        units, depth, of=members.select("position").distinct()
    ).drop("squares")
    candidates = F.slice("neighbours", 1, 2 * col("_size") - 1).alias("wishes")
    return (
        members.join(
            add_join_hint(neighbour_lists, units.count * (depth + 4) * WORD_BYTES),
            "position",
        )
        .groupBy(*key_cols)
        .agg(sort_array(collect_list(struct("position", candidates))).alias("seats"))
        .select(
            *key_cols,
            col("seats.position").alias("members"),
            _assign_controls_greedily(col("seats.position"), col("seats.wishes")).alias(
                "controls"
            ),
        )
    )


def _assign_controls_greedily(members: Column, candidate_lists: Column) -> Column:
    """Assign each member its first unused candidate.

    The fold's accumulator holds the members followed by the controls assigned so far.
    """

    def append_first_unused(acc: Column, candidates: Column) -> Column:
        return array_append(acc, get(array_except(candidates, acc), 0))

    used_positions = aggregate(
        candidate_lists, members.cast("array<bigint>"), append_first_unused
    )
    return F.slice(used_positions, size(members) + 1, size(members))
