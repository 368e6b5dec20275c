"""Find all embedding pairs above a cosine similarity threshold with a cover tree self-join.

The upper levels of the tree are DataFrames. At each level, nodes too large for one task are split
around centres chosen from an epsilon-net of a sample, and each child's covering radius is computed
over all its points. The traversal is a DataFrame of node pairs, joined to their children at each
level. A pair is pruned if its radii prove that no points match, and accepted whole if they prove
that all points match. The remaining leaf pairs (tiles) go to tasks, which traverse the lower
levels (see ``cover_tree``). Sampling only affects the shape of the tree, so the result is exact.

Pruning is data-dependent. Vectors spread uniformly over all dimensions cannot be pruned, and the
work is then quadratic in the number of vectors, although tiles stay bounded in size.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
)

from tillroll.functions.chance import seeded_hash
from tillroll.functions.vectors import distance
from tillroll.llm import cover_tree
from tillroll.llm.cover_tree import TOLERANCE, CoverTree, Node, chord_distance
from tillroll.llm.forest import UnionFind
from tillroll.llm.tasks import map_partition_rows, make_row_udf
from tillroll.operators.arrays import to_matrix
from tillroll.operators.components import connected_components
from tillroll.sources.scratch import stage

LEAF_BYTES = 2**21
SAMPLE_POINTS = 512
MAX_BRANCHES = 32
POINT_COLUMNS = ["vec_id", "copies", "vector"]
ROUTED_SCHEMA = "node array<int>, vec_id bigint, copies bigint, vector binary, branch int, gap double"
LEAF_SCHEMA = """struct<ids binary, copies binary, points binary,
    nodes array<struct<parent int, start int, split int, stop int, centre int, radius double>>>"""


def embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.95, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns (vec_id, n_links, component_id, kept) for each input row of (vec_id, embedding).

    Two vectors of the same dimension share an edge if their cosine similarity, in double precision,
    is at least ``min_cosine``. ``n_links`` counts a vector's edges, ``component_id`` is the lowest
    id in its component, and ``kept`` marks the vector with that id. Edges are counted within the
    tasks and never materialised individually.

    A vector that is null, empty or zero, or has a null or non-finite element, has no edges. Rows
    that share an id count as one vector, chosen deterministically from the valid ones. A row with
    a null id has no edges or component and is kept. Other columns are ignored, and empty input
    returns no rows.
    """
    traversal = _TreeTraversal(embeddings, min_cosine, leaf_bytes)
    tile_summaries = traversal.in_tiles(
        _summarise_tile, "vec_id bigint, n_near bigint, linked_to bigint"
    )
    summaries = stage(tile_summaries.union(traversal.in_whole_pairs()))
    degrees = summaries.groupBy(col("vec_id").alias("node")).agg(
        F.sum("n_near").alias("n_near")
    )
    components = connected_components(
        degrees, summaries.select("vec_id", "linked_to").toDF("a", "b")
    )
    vector_stats = traversal.members.join(
        stage(degrees.join(components, "node")), expr("original = node")
    )
    component_id = coalesce("component", "vec_id")
    return (
        embeddings.select(col("vec_id").cast("long"))
        .join(vector_stats, "vec_id", "left")
        .select(
            "vec_id",
            coalesce(col("n_near") - 1, lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def embedding_pairs(
    embeddings: DataFrame, min_cosine: float = 0.95, leaf_bytes: int = LEAF_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct vectors, and a mapping from ids to representatives.

    Edges are defined as in ``embedding_duplicates`` and returned as (a, b) with a < b, where each
    distinct vector is represented by its lowest id. The second DataFrame maps each vec_id with a
    valid vector to that representative, in the ``original`` column.
    """
    traversal = _TreeTraversal(embeddings, min_cosine, leaf_bytes, accept_whole=False)
    return traversal.in_tiles(_iter_tile_pairs, "a bigint, b bigint"), traversal.members


class _TreeTraversal:
    """Builds and traverses the upper tree levels over the distinct vectors, one level at a time.

    A node is identified by its path. The path starts with the vector size in bytes, so each
    dimensionality has its own root. Node pairs are stored in the struct columns ``x`` and ``y``.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        min_cosine: float,
        leaf_bytes: int,
        accept_whole: bool = True,
    ) -> None:
        self._min_cosine = min_cosine
        self._leaf_bytes = leaf_bytes
        points, self.members = _deduplicate_vectors(embeddings)
        points = points.withColumn("node", array(F.length("vector")))
        level = stage(_aggregate_node_stats(points.withColumn("gap", lit(2.0))))
        root = _node_struct(lit(None).cast("array<double>"))
        pairs = level.select(
            root.alias("x"), root.alias("y"), lit(False).alias("whole")
        )
        leaf_point_dfs = []
        accepted_pair_dfs = [pairs.filter("whole")]
        while True:
            leaves = level.filter(~self._too_large()).select("node")
            leaf_point_dfs.append(
                points.join(leaves, "node").select("node", *POINT_COLUMNS)
            )
            if (oversized_nodes := level.filter(self._too_large())).isEmpty():
                break
            points, level = self._divide(points, oversized_nodes)
            pairs = stage(
                self._pair_children(pairs.filter("NOT whole"), level, accept_whole)
            )
            accepted_pair_dfs.append(pairs.filter("whole"))
        self._placed = reduce(DataFrame.union, leaf_point_dfs)
        self._whole = reduce(DataFrame.union, accepted_pair_dfs)
        self.leaf_pairs = (
            pairs.filter("NOT whole").select("x.node", "y.node").toDF("x", "y")
        )

    def in_whole_pairs(self) -> DataFrame:
        """Return (vec_id, neighbour count, connected id) for the node pairs accepted whole."""
        both_directions = array(struct("x", "y"), expr("named_struct('x', y, 'y', x)"))
        pairs = stage(self._whole.select(inline(array_distinct(both_directions))))
        neighbour_counts = pairs.groupBy("x.node", "x.first_id").agg(
            F.sum("y.n_rows").alias("n_near")
        )
        ancestors = transform("node", lambda _, depth: F.slice("node", 1, depth + 1))
        return (
            self._placed.select("vec_id", explode(ancestors).alias("node"))
            .join(stage(neighbour_counts), "node")
            .select("vec_id", "n_near", "first_id")
            .union(pairs.select("x.first_id", lit(0), "y.first_id"))
        )

    def in_tiles(
        self, process_tile: Callable[["_Tile"], Iterator[tuple]], schema: str
    ) -> DataFrame:
        """Apply ``process_tile`` to each remaining leaf pair and return the rows it yields."""
        min_cosine = self._min_cosine
        leaf_points = sort_array(collect_list(struct("vec_id", "copies", "vector")))
        leaves = self._placed.groupBy("node").agg(leaf_points.alias("content"))
        leaves = stage(
            leaves.select(
                "node", make_row_udf(_build_leaf, LEAF_SCHEMA)("content").alias("it")
            )
        )
        tiles = self.leaf_pairs.join(
            leaves.toDF("x", "x_leaf").hint("merge"), "x"
        ).join(leaves.toDF("y", "y_leaf").hint("merge"), "y")

        def process_partition(pairs: Iterator[dict]) -> Iterator[tuple]:
            for pair in pairs:
                yield from process_tile(
                    _Tile(pair["x_leaf"], pair["y_leaf"], min_cosine)
                )

        return map_partition_rows(tiles, process_partition, schema)

    def _too_large(self) -> Column:
        return (self._n_leaves() > 1) & (col("n_points") > 1)

    def _n_leaves(self) -> Column:
        return col("n_points") * col("node")[0] / self._leaf_bytes

    def _divide(
        self, points: DataFrame, nodes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``nodes``, returning their points reassigned to child nodes, and the children."""
        n_branches = least(ceil(1.5 * self._n_leaves()), lit(MAX_BRANCHES))
        n_buckets = ceil(col("n_points") / SAMPLE_POINTS)
        nodes = nodes.select(
            "node", "radius", n_branches.alias("n"), n_buckets.alias("n_lots")
        )
        bucketed = points.select("node", *POINT_COLUMNS).join(nodes, "node")
        bucketed = bucketed.withColumn(
            "lot", pmod(seeded_hash(0, "node", "vec_id"), "n_lots")
        )

        sample = sort_array(collect_list(struct(seeded_hash(1, "vec_id"), "vector")))[
            "vector"
        ]
        choose_branches_udf = make_row_udf(
            _choose_branches, "array<struct<centre array<double>, reach double>>"
        )
        samples = (
            bucketed.filter("lot = 0")
            .groupBy(*nodes.columns)
            .agg(sample.alias("sample"))
        )
        branches = choose_branches_udf("sample", "radius", "n").alias("ways")
        splits = stage(samples.select("node", "n_lots", branches))

        bucket_id = explode(sequence(lit(0), col("n_lots") - 1)).alias("lot")
        routed = (
            bucketed.select("node", "lot", *POINT_COLUMNS)
            .groupBy("node", "lot")
            .cogroup(splits.select("node", bucket_id, "ways").groupBy("node", "lot"))
            .applyInArrow(_route_points, ROUTED_SCHEMA)
        )
        points = stage(routed.withColumn("node", array_append("node", col("branch"))))
        centres = splits.select("node", posexplode("ways.centre")).toDF(
            "parent", "way", "centre"
        )
        centres = centres.withColumn("node", array_append("parent", col("way")))
        return points, stage(_aggregate_node_stats(points).join(centres, "node"))

    def _pair_children(
        self, pairs: DataFrame, level: DataFrame, accept_whole: bool
    ) -> DataFrame:
        """Expand split nodes into their children, then prune or accept pairs by distance bounds."""
        children = level.select("parent", _node_struct(col("centre")).alias("child"))
        for side in ("x", "y"):
            pairs = pairs.withColumn("parent", col(side)["node"]).join(
                children, "parent", "left"
            )
            pairs = pairs.withColumn(side, coalesce("child", side)).select("x", "y")
        centre_distance = distance("x.centre", "y.centre")
        radius_sum = col("x.radius") + col("y.radius")
        max_distance = float(chord_distance(self._min_cosine))
        # An unsplit root has a null centre and so no bounds; its pair is always sent to a task.
        may_match = coalesce(
            centre_distance - radius_sum <= max_distance + TOLERANCE, lit(True)
        )
        all_match = coalesce(
            centre_distance + radius_sum <= max_distance - TOLERANCE, lit(False)
        )
        return pairs.filter(expr("x.node <= y.node") & may_match).select(
            "x", "y", (all_match & lit(accept_whole)).alias("whole")
        )


def _deduplicate_vectors(embeddings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct unit vectors as (vec_id, copies, vector), and each id's ``original``."""
    normalize_udf = arrow_udf(_normalize_vectors, "binary")
    vector = normalize_udf(col("embedding").cast("array<double>")).alias("vector")
    normalized = embeddings.select(col("vec_id").cast("long"), vector).filter(
        "vec_id IS NOT NULL"
    )
    normalized = stage(
        normalized.groupBy("vec_id").agg(F.max("vector").alias("vector")).dropna()
    )
    counts = normalized.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n")
    )
    points = stage(counts.select("vec_id", col("n").alias("copies"), "vector"))
    digest = sha2("vector", 256).alias("digest")
    representatives = points.select(digest, col("vec_id").alias("original"))
    return points, normalized.select(digest, "vec_id").join(
        representatives, "digest"
    ).drop("digest")


def _aggregate_node_stats(points: DataFrame) -> DataFrame:
    return points.groupBy("node").agg(
        F.count("*").alias("n_points"),
        F.sum("copies").alias("n_rows"),
        F.min("vec_id").alias("first_id"),
        F.max("gap").alias("radius"),
    )


def _node_struct(centre: Column) -> Column:
    return struct("node", "n_rows", "first_id", "radius", centre.alias("centre"))


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    """L2-normalise each vector and return its bytes, or null if the vector is invalid.

    Vectors are first scaled by their largest absolute value so that squaring cannot overflow.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    normalized = np.full(len(vectors), None)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = to_matrix(vectors.take(rows))
        max_abs = np.abs(matrix).max(axis=1)
        is_valid = (max_abs > 0) & np.isfinite(max_abs)
        matrix = matrix[is_valid] / max_abs[is_valid, None]
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        normalized[rows[is_valid]] = [vector.tobytes() for vector in matrix]
    return pa.array(normalized, "binary")


def _decode_matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors)).reshape(len(vectors), -1)


def _choose_branches(
    sample: list[bytes], radius: float, n_branches: int
) -> list[tuple]:
    """Choose (centre, cover radius) for a node's children from an epsilon-net of its sample.

    The net uses about half the node's radius. Each large group becomes a child with that cover
    radius, centred on the group's mean. There may be too many small groups to do the same, so a
    few of them become catch-all children with an unbounded radius for any uncovered points.
    """
    points = _decode_matrix(sample)
    if radius < TOLERANCE:
        # The points are indistinguishable, so use a negative radius to force round-robin routing.
        return [(points[0], -1.0)] * n_branches
    cover_radius = cover_tree.child_cover_radius(radius)
    groups = sorted(cover_tree.net(points, cover_radius), key=len, reverse=True)
    points_per_branch = len(points) / n_branches
    means = [
        points[group].mean(axis=0)
        for group in groups
        if len(group) > max(1, points_per_branch / 2)
    ]
    small_groups = groups[len(means) :]
    catch_all_groups = (
        small_groups[: math.ceil(sum(map(len, small_groups)) / points_per_branch)]
        or groups[:1]
    )
    branches = [(mean / np.linalg.norm(mean), cover_radius) for mean in means]
    return branches + [(points[group[0]], math.inf) for group in catch_all_groups]


def _route_points(rows: pa.Table, split: pa.Table) -> pa.Table:
    """Assign each point to the nearest child that covers it, preferring bounded children."""
    branches = split["ways"][0].as_py()
    centres, cover_radii = (
        np.array([child[field] for child in branches]) for field in ("centre", "reach")
    )
    points = np.frombuffer(b"".join(rows["vector"].to_pylist())).reshape(
        -1, centres.shape[1]
    )
    distances = chord_distance(points @ centres.T)
    # Distances are at most 2, so the penalty ranks every bounded child before the unbounded ones.
    costs = np.where(
        distances <= cover_radii, distances + 4 * np.isinf(cover_radii), math.inf
    )
    round_robin = np.argsort(np.argsort(rows["vec_id"].to_numpy())) % len(branches)
    branch = np.where(np.isfinite(costs).any(axis=1), costs.argmin(axis=1), round_robin)
    rows = rows.drop_columns("lot").append_column("branch", pa.array(branch, "int32"))
    return rows.append_column(
        "gap", pa.array(distances[np.arange(len(distances)), branch])
    )


def _build_leaf(content: list[dict]) -> tuple:
    ids, copies, vectors = zip(*(point.values() for point in content))
    points = _decode_matrix(vectors)
    order, nodes = cover_tree.build_tree(points)
    return (
        *(np.array(column)[order].tobytes() for column in (ids, copies, points)),
        nodes,
    )


def _deserialize_leaf(leaf: dict) -> CoverTree:
    nodes = [Node(**node) for node in leaf["nodes"]]
    return CoverTree(np.frombuffer(leaf["points"]).reshape(nodes[0].stop, -1), nodes)


class _Tile:
    """The concatenated points of two leaves, or the points of one leaf paired with itself."""

    def __init__(self, x: dict, y: dict, min_cosine: float) -> None:
        self.is_one_leaf = x["ids"] == y["ids"]
        self.ids, self.copies = (
            np.frombuffer(x[name] if self.is_one_leaf else x[name] + y[name], np.int64)
            for name in ("ids", "copies")
        )
        self._trees = (_deserialize_leaf(x), _deserialize_leaf(y))
        self._min_cosine = min_cosine

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each edge once, in batches of (left, right) point indices."""
        left_tree, right_tree = self._trees
        for rows, columns, mask in left_tree.links_with(right_tree, self._min_cosine):
            if mask.any():
                row, column = np.divmod(np.flatnonzero(mask), len(columns))
                left = rows[row]
                right = columns[column] + len(self.ids) - len(right_tree.points)
                yield left[left < right], right[left < right]


def _summarise_tile(tile: _Tile) -> Iterator[tuple]:
    """Yield (vec_id, neighbour count, connected id) for the points that have neighbours.

    A point's own copies are counted only in the tile that pairs its leaf with itself.
    """
    union_find = UnionFind(tile.ids)
    n_neighbours = tile.copies * tile.is_one_leaf
    for left, right in tile.links():
        np.add.at(n_neighbours, left, tile.copies[right])
        np.add.at(n_neighbours, right, tile.copies[left])
        union_find.link(left, right)
    root_by_id = dict(union_find.edges())
    for vec_id, count in zip(
        tile.ids[n_neighbours > 0].tolist(), n_neighbours[n_neighbours > 0].tolist()
    ):
        yield vec_id, count, root_by_id.get(vec_id)


def _iter_tile_pairs(tile: _Tile) -> Iterator[tuple]:
    for left, right in tile.links():
        yield from zip(*np.sort([tile.ids[left], tile.ids[right]], axis=0).tolist())
