"""Nearest-neighbour search and pairwise distances between the series of units.

Units are partitioned into k-d tree cells of nearby series. Each query first searches its home
cell, which gives an upper bound on the search radius, and then only the cells within that radius.
Each task compares one tile of bounded size and returns at most the requested number of neighbours.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tillroll.functions.vectors import distance
from tillroll.operators.arrays import squared_norms, to_list_array, to_matrix
from tillroll.operators.cells import KDTree, build_kd_tree
from tillroll.operators.frequency import top_n_per_group
from tillroll.operators.ordering import add_row_positions_with_size
from tillroll.operators.placement import prepare_lookup_table, repartition_across_cores
from tillroll.operators.units import Units
from tillroll.sources.scratch import materialize

CELL_SIZE = 4096
TILE_ROWS = 512
UNITS_PER_TASK = 50_000
PAIR_BLOCK_SIZE = 128
SEEKER_BLOCK_BYTES = 2**25

_NEIGHBOURS_SCHEMA = "position bigint, neighbours array<bigint>, squares array<double>"


def find_nearest_neighbours(
    units: Units, depth: int, *, of: DataFrame | None = None, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find the exact ``depth`` nearest neighbours of each ``position`` within its pool.

    ``neighbours`` holds their positions, nearest first, and ``squares`` their squared Euclidean
    distances; ties go to the lowest position. If ``of`` is given, only those positions are
    guaranteed a result. Pools that fit into one cell skip the k-d tree, which is faster and gives
    the same neighbours.
    """
    points = _select_points(units, depth)
    is_small_pool = col("pool_size") <= cell_size
    neighbour_lists = _search_whole_pools(
        points.filter(is_small_pool), units.count, depth
    )
    n_large_pool_units = (
        units.count > cell_size and points.filter(~is_small_pool).count()
    )
    if not n_large_pool_units:
        return neighbour_lists
    return neighbour_lists.union(
        _search_cells(
            points.filter(~is_small_pool), n_large_pool_units, depth, of, 1.0, cell_size
        )
    )


def find_neighbours_by_cell(
    units: Units, depth: int, *, reach: float = 1.0, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Like ``find_nearest_neighbours``, but always partition the units into at least four cells.

    With a ``reach`` of 1 the search is exact. A smaller value skips cells beyond that fraction of a
    unit's search radius, so a returned distance is at most ``1 / reach`` times the true one.
    """
    if not 0 < reach <= 1:
        raise ValueError("the reach of a search must be above 0, up to 1")
    return _search_cells(
        _select_points(units, depth), max(1, units.count), depth, None, reach, cell_size
    )


def explode_neighbours(neighbour_lists: DataFrame, units: Units) -> DataFrame:
    """Explode the lists into rows of ``unit``, ``neighbour_rank``, ``neighbour``, ``distance``."""
    ranked = neighbour_lists.select(
        "position",
        posexplode(arrays_zip("neighbours", "squares")).alias("index", "found"),
    )
    ranked = ranked.withColumn("other", col("found.neighbours"))
    with_ids = units.attach(
        units.attach(ranked, "position", unit="unit"), "other", neighbour="unit"
    )
    return with_ids.select(
        "unit",
        (col("index") + 1).alias("neighbour_rank"),
        "neighbour",
        sqrt("found.squares").alias("distance"),
    )


def compute_pairwise_distances(units: Units, block: int = PAIR_BLOCK_SIZE) -> DataFrame:
    """Compute the ``distance`` of every pair of units in a pool, ``unit_a`` before ``unit_b``.

    The output size is inherently quadratic, so no other operator depends on it. It is computed in
    tiles of ``block`` by ``block`` units, which an equi-join distributes evenly over the cluster.
    """
    block_index = floor((col("position") - col("pool")) / block)
    last_block_index = floor((col("pool_size") - 1) / block)

    def build_join_side(name: str, tile_row: Column, tile_column: Column) -> DataFrame:
        tiled = units.table.select(
            "*", tile_row.alias("row"), tile_column.alias("column")
        ).select(
            array("pool", "row", "column").alias("tile"),
            struct("position", "unit", "series").alias(name),
        )
        return repartition_across_cores(tiled, "tile")

    return (
        build_join_side(
            "a", block_index, explode(sequence(block_index, last_block_index))
        )
        .join(
            build_join_side(
                "b", explode(sequence(lit(0), block_index)), block_index
            ).hint("merge"),
            "tile",
        )
        .filter(col("a.position") < col("b.position"))
        .select(
            col("a.unit").alias("unit_a"),
            col("b.unit").alias("unit_b"),
            distance("a.series", "b.series").alias("distance"),
        )
    )


def _select_points(units: Units, depth: int) -> DataFrame:
    if depth < 1:
        raise ValueError("a search needs at least one neighbour")
    return units.table.select("pool", "pool_size", "position", "series")


def _search_whole_pools(points: DataFrame, count: int, depth: int) -> DataFrame:
    """Search pools that fit into one cell by brute force, with no k-d tree or second pass."""
    n_tile_rows = ceil(col("pool_size") / TILE_ROWS)
    points = points.withColumns(
        {"cell": lit(0), "rows": n_tile_rows, "columns": lit(1)}
    )
    return _search_tiles(points.withColumn("limit", lit(np.inf)), points, count, depth)


def _search_cells(
    points: DataFrame,
    count: int,
    depth: int,
    of: DataFrame | None,
    reach: float,
    cell_size: int,
) -> DataFrame:
    """Search the home cell, then the cells within the squared distance ``limit`` found there."""
    # Ties go to the lowest position, so only the first depth + 1 duplicates can be neighbours.
    candidates = top_n_per_group(
        points, ["pool", "series"], ["position"], depth + 1, "copy"
    )
    tree = build_kd_tree(candidates, count, cell_size)
    candidates = materialize(candidates.withColumn("cell", tree.home("series")))
    queries = (
        points
        if of is None
        else points.join(prepare_lookup_table(of), "position", "left_semi")
    )

    home_probes = queries.withColumns(
        {"cell": tree.home("series"), "limit": lit(np.inf)}
    )
    home_results = materialize(
        _probe_cells(home_probes, candidates, count, depth, cell_size)
    )
    limits = home_results.groupBy("position").agg(
        coalesce(F.min(get("squares", depth - 1)), lit(np.inf)).alias("limit")
    )
    queries = queries.join(limits.hint("merge"), "position")
    if of is None:
        nearby_cells = tree.around("series", col("limit") * reach**2)
        probes = queries.withColumn("cell", explode(nearby_cells))
        nearby_results = [_probe_cells(probes, candidates, count, depth, cell_size)]
    else:
        nearby_results = _search_other_cells(
            queries, tree, candidates, count, depth, cell_size
        )
    all_results = reduce(DataFrame.union, nearby_results, home_results).select(
        "position", inline(arrays_zip("squares", "neighbours"))
    )
    return (
        top_n_per_group(
            all_results, ["position"], ["squares", "neighbours"], depth, "rank"
        )
        .groupBy("position")
        .agg(
            sort_array(collect_list(struct("rank", "neighbours", "squares"))).alias(
                "best"
            )
        )
        .select("position", "best.neighbours", "best.squares")
    )


def _probe_cells(
    probes: DataFrame, candidates: DataFrame, count: int, depth: int, cell_size: int
) -> DataFrame:
    """Shuffle each probe to its ``cell`` and search that cell's candidates."""
    probes = materialize(probes)
    cell_key = ["pool", "cell"]
    n_tile_rows = ceil(F.count("*") / (4 * TILE_ROWS)).alias("rows")
    grid = prepare_lookup_table(
        probes.groupBy(*cell_key)
        .agg(n_tile_rows)
        .join(_count_tile_columns(candidates, cell_size), cell_key)
    )
    return _search_tiles(
        probes.join(grid, cell_key), candidates.join(grid, cell_key), count, depth
    )


def _search_other_cells(
    queries: DataFrame,
    tree: KDTree,
    candidates: DataFrame,
    count: int,
    depth: int,
    cell_size: int,
) -> Iterator[DataFrame]:
    """Search the non-home cells for a small set of queries, sent to tasks in batches sized by bytes.

    Each cell filters the batch to nearby queries, which avoids creating a row per query and cell.
    """
    queries = queries.select("pool", "series", "limit", col("position").alias("own"))
    queries, n_queries, n_bytes = add_row_positions_with_size(queries, "own")
    batch_size = max(1, SEEKER_BLOCK_BYTES * n_queries // max(1, n_bytes))
    tiles = candidates.join(
        prepare_lookup_table(_count_tile_columns(candidates, cell_size)),
        ["pool", "cell"],
    )
    tiles = tiles.withColumn("column", pmod(xxhash64("position"), "columns"))
    tile_key = ("pool", "cell", "column")
    tiles = repartition_across_cores(
        tiles.select(*tile_key, "position", "series"),
        *tile_key,
        min_tasks=count // cell_size,
    )
    for start in range(0, n_queries, batch_size):
        batch = queries.filter(
            col("position").between(start, start + batch_size - 1)
        ).withColumns({"position": col("own"), "cell": tree.home("series")})
        yield materialize(
            tiles.groupBy(*tile_key).applyInArrow(
                _make_cell_searcher(batch.toArrow(), depth), _NEIGHBOURS_SCHEMA
            )
        )


def _make_cell_searcher(
    queries: pa.Table, depth: int
) -> Callable[[pa.Table], pa.Table]:
    def search_tile(tile: pa.Table) -> pa.Table:
        pool, cell = tile["pool"][0], tile["cell"][0]
        external_queries = queries.filter(
            (pc.field("pool") == pool) & (pc.field("cell") != cell)
        )
        tile_vectors = to_matrix(tile["series"])
        query_vectors = to_matrix(external_queries["series"]).reshape(
            -1, tile_vectors.shape[1]
        )
        bbox_sq_distances = squared_norms(
            query_vectors
            - query_vectors.clip(tile_vectors.min(axis=0), tile_vectors.max(axis=0))
        )
        neighbour_lists = _find_nearest_batched(
            external_queries.filter(
                bbox_sq_distances <= external_queries["limit"].to_numpy()
            ),
            tile,
            depth,
        )
        return neighbour_lists.filter(pc.list_value_length(pc.field("squares")) > 0)

    return search_tile


def _count_tile_columns(candidates: DataFrame, cell_size: int) -> DataFrame:
    """Compute how many tile ``columns`` each cell needs for its candidates to fit into tasks."""
    n_tile_columns = ceil(F.count("*") / (2 * cell_size))
    return candidates.groupBy("pool", "cell").agg(n_tile_columns.alias("columns"))


def _search_tiles(
    probes: DataFrame, candidates: DataFrame, count: int, depth: int
) -> DataFrame:
    """Search each cell as a grid of ``rows`` by ``columns`` tiles, to spread skew across tasks."""

    def hash_to_bucket(count: str) -> Column:
        return pmod(xxhash64("position"), col(count))

    def explode_buckets(count: str) -> Column:
        return explode(sequence(lit(0), col(count).cast("bigint") - 1))

    def search_tile(tile: pa.Table) -> pa.Table:
        is_probe = pc.field("limit").is_valid()
        return _find_nearest_batched(
            tile.filter(is_probe), tile.filter(~is_probe), depth
        )

    unit_cols = ("pool", "cell", "position", "series")
    tiled_probes = probes.select(
        *unit_cols,
        hash_to_bucket("rows").alias("row"),
        explode_buckets("columns").alias("column"),
        "limit",
    )
    tiled_candidates = candidates.select(
        *unit_cols,
        explode_buckets("rows").alias("row"),
        hash_to_bucket("columns").alias("column"),
    )
    tiles = tiled_probes.unionByName(tiled_candidates, allowMissingColumns=True).select(
        array("pool", "cell", "row", "column").alias("tile"),
        "position",
        "series",
        "limit",
    )
    repartitioned = repartition_across_cores(
        tiles, "tile", min_tasks=count // UNITS_PER_TASK
    )
    return repartitioned.groupBy("tile").applyInArrow(search_tile, _NEIGHBOURS_SCHEMA)


def _find_nearest_batched(
    queries: pa.Table, candidates: pa.Table, depth: int
) -> pa.Table:
    batch_starts = range(0, max(1, len(queries)), TILE_ROWS)
    return pa.concat_tables(
        _find_nearest(queries.slice(start, TILE_ROWS), candidates, depth)
        for start in batch_starts
    )


def _find_nearest(queries: pa.Table, candidates: pa.Table, depth: int) -> pa.Table:
    """Return the ``depth`` nearest candidates within each query's ``limit``."""
    query_positions = queries["position"].to_numpy()
    candidate_positions = candidates["position"].to_numpy()
    query_idx = candidate_idx = np.empty(0, np.int64)
    sq_distances = np.empty(0)
    if len(query_positions) and len(candidate_positions):
        query_vectors = to_matrix(queries["series"])
        candidate_vectors = to_matrix(candidates["series"])
        query_idx, candidate_idx = _prune_candidates(
            query_vectors, candidate_vectors, queries["limit"].to_numpy(), depth + 1
        )
        sq_distances = squared_norms(
            query_vectors[query_idx] - candidate_vectors[candidate_idx]
        )
    order = np.lexsort((candidate_positions[candidate_idx], sq_distances, query_idx))
    order = order[
        query_positions[query_idx[order]] != candidate_positions[candidate_idx[order]]
    ]
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < depth]
    return pa.table(
        {
            "position": query_positions,
            "neighbours": to_list_array(
                candidate_positions[candidate_idx[top_k]],
                query_idx[top_k],
                len(query_positions),
            ),
            "squares": to_list_array(
                sq_distances[top_k], query_idx[top_k], len(query_positions)
            ),
        }
    )


def _prune_candidates(
    query_vectors: np.ndarray, candidate_vectors: np.ndarray, limits: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices that may be among each query's ``n`` nearest.

    A matrix product gives all squared distances quickly but with rounding errors, so it is only
    used to discard candidates that are too far away even after adding a generous error margin.
    """
    query_sq_norms = squared_norms(query_vectors)
    approx_scores = query_vectors @ (-2 * candidate_vectors.T)
    approx_scores += squared_norms(candidate_vectors)
    if len(candidate_vectors) > n:
        limits = np.minimum(
            limits,
            np.partition(approx_scores, n - 1, axis=1)[:, n - 1] + query_sq_norms,
        )
    error_margin = 1e-12 * (query_sq_norms + np.abs(limits))
    return np.nonzero(
        approx_scores <= (limits + error_margin - query_sq_norms)[:, None]
    )
