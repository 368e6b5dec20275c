"""Splits candidate pools into bounded-size tiles and finds the similar pairs within each tile."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from tillroll.functions.chance import seeded_hash
from tillroll.llm.forest import UnionFind
from tillroll.llm.prefixes import ShingleOrder
from tillroll.llm.tasks import map_partition_rows
from tillroll.llm.words import concat_ranges
from tillroll.sources.scratch import stage

# Approximate block size in documents or shingles, whichever is reached first. A tile is two blocks.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 2**18


def with_pool_stats(members: DataFrame) -> DataFrame:
    """Add each pool's ``n_blocks`` and ``hub`` (its most central document) to its members."""
    pool_stats = members.groupBy("pool").agg(
        _block_count(lit(True)).alias("n_blocks"),
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("hub"),
    )
    return members.join(stage(pool_stats), "pool")


def assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign a small pool to one tile, and hash-partition a large pool in two independent rounds.

    The hub is replicated to every tile of the first round, as it may be many documents' only match.
    """
    n_blocks = col("n_blocks")
    first_tile, second_tile = (
        seed * n_blocks + pmod(seeded_hash(seed, "doc_id"), n_blocks) for seed in (0, 1)
    )
    is_replicated = (n_blocks == 1) | (col("doc_id") == col("hub"))
    tiles = when(is_replicated, sequence(lit(0), n_blocks - 1)).otherwise(
        array(first_tile, second_tile)
    )
    return members.withColumn("tile", explode(tiles))


def assign_cross_component_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles covering a pool's pairs, except redundant ones within its largest component."""
    component_sizes = members.groupBy("pool", "node").count()
    largest = component_sizes.groupBy("pool").agg(
        F.max(struct("count", "node"))["node"].alias("largest")
    )
    flagged = members.join(stage(largest), "pool").withColumn(
        "settled", expr("node = largest")
    )
    return assign_all_pairs_tiles(stage(flagged))


def assign_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Assign two-block tiles covering every pair in a pool, unless both members are ``settled``."""
    settled = col("settled")
    block_counts = members.groupBy("pool").agg(
        _block_count(~settled).alias("n_open"), _block_count(settled).alias("n_settled")
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    doc_hash = seeded_hash(2, "doc_id")
    block = when(settled, n_open + pmod(doc_hash, n_settled)).otherwise(
        pmod(doc_hash, n_open)
    )
    n_partners = when(settled, n_open).otherwise(n_open + n_settled)
    return (
        members.join(stage(block_counts.filter(n_open > 0)), "pool")
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("tile", sort_array(array(block, "partner")))
    )


def find_spanning_edges(tiled: DataFrame, order: Broadcast) -> DataFrame:
    """Return each tile's spanning forest as (a, b) edges, skipping already connected pairs."""
    return _search_tiles(tiled, order, _tile_spanning_edges, "a bigint, b bigint")


def find_all_edges(tiled: DataFrame, order: Broadcast) -> DataFrame:
    """Return (a, b, similarity) for every matching pair of nodes in each tile."""
    return _search_tiles(
        tiled, order, _iter_tile_edges, "a bigint, b bigint, similarity double"
    )


def _block_count(condition: Column) -> Column:
    block_fraction = greatest(lit(1 / BLOCK_DOCUMENTS), col("size") / BLOCK_SHINGLES)
    return ceil(F.sum(when(condition, least(block_fraction, lit(1.0))).otherwise(0.0)))


def _search_tiles(
    tiled: DataFrame,
    order: Broadcast,
    find_edges: Callable[["_Tile"], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    def search_partition(tiles: Iterator[dict]) -> Iterator[tuple]:
        for tile in tiles:
            yield from find_edges(_Tile(tile["members"], order.value))

    members = collect_set(struct("node", col("text").cast("binary").alias("text")))
    tiles = (
        tiled.filter("text IS NOT NULL")
        .groupBy("pool", "tile")
        .agg(members.alias("members"))
    )
    return map_partition_rows(tiles, search_partition, columns)


class _Tile:
    """A tile's texts encoded as bitsets, with one bit per token shared by at least two texts."""

    def __init__(self, members: list[dict], order: ShingleOrder) -> None:
        self.ids = np.array([member["node"] for member in members])
        self._rule = order.rule
        token_sets = list(order.sets([member["text"] for member in members]))
        self.sizes = np.array([len(tokens) for tokens in token_sets])
        self._matches = np.array([order.matches(tokens) for tokens in token_sets])

        _, token_ids, counts = np.unique(
            np.concatenate(token_sets), return_inverse=True, return_counts=True
        )
        row_ids = np.repeat(np.arange(len(token_sets)), self.sizes)
        bit_positions = np.cumsum(counts > 1)[token_ids]
        is_shared = (counts > 1)[token_ids]
        in_prefix = (
            concat_ranges(self.sizes)
            < (self._rule.spare(self.sizes) + self._matches)[row_ids]
        )
        self._sets, self._prefixes = (
            _pack_bitsets(len(token_sets), row_ids[mask], bit_positions[mask])
            for mask in (is_shared, is_shared & in_prefix)
        )

    def partners(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``candidates`` that match ``member``, and their overlap sizes."""
        min_prefix_overlap = np.minimum(
            self._matches[member], self._matches[candidates]
        )
        candidates = candidates[
            _count_common_bits(self._prefixes, member, candidates)
            >= min_prefix_overlap.clip(min=1)
        ]
        overlaps = _count_common_bits(self._sets, member, candidates)
        is_match = self._rule.suffices(
            overlaps, self.sizes[member] + self.sizes[candidates]
        )
        return candidates[is_match], overlaps[is_match]


def _tile_spanning_edges(tile: _Tile) -> list[tuple[int, int]]:
    union_find = UnionFind(tile.ids)
    members = np.arange(len(tile.ids))
    for member in members[:-1]:
        remaining = members[member + 1 :]
        unconnected = remaining[union_find.roots(remaining) != union_find.roots(member)]
        if len(unconnected):
            neighbors, _ = tile.partners(member, unconnected)
            union_find.link(np.full(len(neighbors), member), neighbors)
    return union_find.edges()


def _iter_tile_edges(tile: _Tile) -> Iterator[tuple[int, int, float]]:
    for member, node_id in enumerate(tile.ids.tolist()):
        neighbors, overlaps = tile.partners(member, np.flatnonzero(tile.ids > node_id))
        similarities = overlaps / (
            tile.sizes[member] + tile.sizes[neighbors] - overlaps
        )
        for neighbor_id, similarity in zip(
            tile.ids[neighbors].tolist(), similarities.tolist()
        ):
            yield node_id, neighbor_id, similarity


def _pack_bitsets(n_rows: int, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
    packed = np.zeros((n_rows, bits.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        packed.ravel(),
        rows * packed.shape[1] + bits // 64,
        1 << (bits % 64).view(np.uint64),
    )
    return packed


def _count_common_bits(
    rows: np.ndarray, query: int, candidates: np.ndarray
) -> np.ndarray:
    nonzero_cols = np.flatnonzero(rows[query])
    return np.bitwise_count(
        rows[candidates[:, None], nonzero_cols] & rows[query, nonzero_cols]
    ).sum(1, dtype=np.int64)
