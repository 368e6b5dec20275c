"""Greedy pairing of units, closest pair first."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    greatest,
    inline,
    least,
    min_by,
    posexplode,
    size,
    struct,
)

from tillroll.operators.neighbours import CELL_SIZE, find_neighbours_by_cell
from tillroll.operators.ordering import add_row_positions
from tillroll.operators.placement import WORD_BYTES, add_join_hint, prepare_lookup_table
from tillroll.operators.units import Units
from tillroll.sources.scratch import materialize, materialize_with_metric

CANDIDATE_DEPTH = 64


def pair_nearest_units(units: Units, cell_size: int = CELL_SIZE) -> DataFrame:
    """Repeatedly pair the two closest unpaired units.

    Returns each pair in both directions, as ``position`` and ``twin``. Ties go to the lowest
    positions. Unpaired units that are mutual nearest neighbours always end up paired, so each
    iteration adds all such pairs at once. Iterations reuse the neighbour lists, which are
    recomputed over the unpaired units once they yield no more pairs.
    """
    pairs, n_paired = materialize_with_metric(_pair_identical_units(units), count("*"))
    n_paired_at_search = -1
    while n_paired_at_search < n_paired < units.count - 1:
        n_paired_at_search, prev_n_paired = n_paired, -1
        unpaired_df = _filter_unpaired(units.table, pairs, n_paired, "position")
        unpaired_units = replace(
            units, table=materialize(unpaired_df), count=units.count - n_paired
        )
        neighbour_lists = find_neighbours_by_cell(
            unpaired_units, CANDIDATE_DEPTH, cell_size=cell_size
        )
        candidates = materialize(
            neighbour_lists.select("position", posexplode("neighbours"))
        )
        while prev_n_paired < n_paired:
            unpaired_candidates = _filter_unpaired(
                candidates, pairs, n_paired, "position", "col"
            )
            prev_n_paired = n_paired
            pairs, n_paired = materialize_with_metric(
                _add_mutual_nearest_pairs(pairs, unpaired_candidates), count("*")
            )
    return pairs


def _filter_unpaired(
    df: DataFrame, pairs: DataFrame, n_paired: int, *position_cols: str
) -> DataFrame:
    paired_positions = add_join_hint(
        pairs.select(col("position").alias("taken")), 2 * WORD_BYTES * n_paired
    )
    for position_col in position_cols:
        df = df.join(paired_positions, col(position_col) == col("taken"), "left_anti")
    return df


def _add_mutual_nearest_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``pairs`` plus the mutual nearest neighbours among ``candidates``."""
    nearest_candidates = candidates.groupBy("position").agg(min_by("col", "pos"))
    return (
        pairs.union(nearest_candidates)
        .groupBy(least("position", "twin"), greatest("position", "twin"))
        .agg(collect_list(struct("position", "twin")).alias("wishes"))
        .filter(size("wishes") == 2)
        .select(inline("wishes"))
    )


def _pair_identical_units(units: Units) -> DataFrame:
    """Pair units with identical series in position order.

    Mutual nearest-neighbour matching would find only one pair of duplicates per iteration.
    """
    points = units.table.select("pool", "series", col("position").alias("own"))
    sorted_points, _ = add_row_positions(points, *points.columns)
    group_starts = sorted_points.groupBy("pool", "series").agg(
        F.min("position").alias("start")
    )
    pairs = (
        sorted_points.join(prepare_lookup_table(group_starts), ["pool", "series"])
        .groupBy("start", floor((col("position") - col("start")) / 2))
        .agg(F.min("own").alias("position"), F.max("own").alias("twin"))
        .filter("position < twin")
    )
    return pairs.select("position", "twin").union(pairs.select("twin", "position"))
