"""Tests that the cover tree finds the same pairs as brute force while pruning the search."""

import math

import numpy as np
import pytest

from tests.compare import collect_sorted
from tests.llm.corpora import reference_components
from tillroll.llm import queries
from tillroll.llm.cover_tree import (
    CoverTree,
    distances_to_centre,
    build_tree,
    child_cover_radius,
)
from tillroll.llm.embedding_dedup import (
    _TreeTraversal,
    embedding_duplicates,
    embedding_pairs,
)

SMALL_LEAF_BYTES = 60 * 8 * 6


def make_clustered_vectors(n_clusters: int = 12) -> np.ndarray:
    """Generate clusters about as wide as the similarity threshold, plus outliers.

    By default, about a third of the vectors fall in one dense cluster.
    """
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.normal(size=(n_clusters, 6)))
    clusters = (
        np.repeat(centres, 40, axis=0) + rng.normal(size=(40 * n_clusters, 6)) * 0.1
    )
    dense_cluster = centres[0] + rng.normal(size=(250, 6)) * 0.01
    scaled = (
        centres[1] * rng.uniform(0.1, 9, size=(80, 1))
        + rng.normal(size=(80, 6)) * 1e-13
    )
    outliers = rng.normal(size=(60, 6))
    return rng.permutation(
        np.vstack([clusters, dense_cluster, dense_cluster[:30], scaled, outliers])
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_pairs(vectors: np.ndarray, min_cosine: float) -> list[tuple[int, int]]:
    is_similar = np.triu(
        l2_normalize(vectors) @ l2_normalize(vectors).T >= min_cosine, 1
    )
    return list(map(tuple, np.argwhere(is_similar).tolist()))


def table(spark, vectors):
    rows = vectors if isinstance(vectors, list) else list(enumerate(vectors.tolist()))
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_nodes_cover_their_points_with_halving_radii():
    order, nodes = build_tree(points := l2_normalize(make_clustered_vectors()))
    assert sorted(order) == list(range(len(points))) and len(nodes) > 20
    for node in nodes:
        distances = distances_to_centre(
            points[order][node.start : node.stop], points[order][node.centre]
        )
        assert distances.max() == pytest.approx(node.radius, abs=1e-7)
    for node in nodes[1:]:
        parent = nodes[node.parent]
        assert parent.split <= node.start < node.stop <= parent.stop
        assert node.radius <= child_cover_radius(parent.radius) + 1e-7 < parent.radius


def test_traversal_finds_each_similar_pair_once_and_prunes_most_others():
    order, nodes = build_tree(points := l2_normalize(make_clustered_vectors(40)))
    tree = CoverTree(points[order], nodes)
    blocks = list(tree.links_with(tree, 0.95))
    pairs = [
        (r[i], c[j])
        for r, c, mask in blocks
        for i, j in np.argwhere(mask)
        if r[i] < c[j]
    ]
    assert sorted(pairs) == brute_force_pairs(tree.points, 0.95)
    assert sum(mask.size for _, _, mask in blocks) < 0.2 * len(points) ** 2


def test_degrees_and_components_match_brute_force_across_many_leaves(spark):
    edges = brute_force_pairs(vectors := make_clustered_vectors(), 0.95)
    degrees = np.bincount(np.ravel(edges), minlength=len(vectors))
    component_ids = reference_components(range(len(vectors)), edges)
    expected = [
        (n, degrees[n], component_ids[n], n == component_ids[n])
        for n in range(len(vectors))
    ]
    assert (
        collect_sorted(
            embedding_duplicates(table(spark, vectors), leaf_bytes=SMALL_LEAF_BYTES)
        )
        == expected
    )


def test_handles_mixed_dimensions_with_single_leaf_and_multi_leaf_trees(spark):
    vectors_6d = np.random.default_rng(2).normal(size=(150, 6))
    vectors_2d = np.array([[1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [0.0, 1.0]])
    edges = brute_force_pairs(vectors_6d, 0.95) + [
        (a + 150, b + 150) for a, b in brute_force_pairs(vectors_2d, 0.95)
    ]
    degrees = np.bincount(np.ravel(edges), minlength=154)
    component_ids = reference_components(range(154), edges)
    vectors_df = table(
        spark, list(enumerate(vectors_6d.tolist() + vectors_2d.tolist()))
    )
    expected = [
        (n, degrees[n], component_ids[n], n == component_ids[n]) for n in range(154)
    ]
    assert (
        collect_sorted(embedding_duplicates(vectors_df, leaf_bytes=SMALL_LEAF_BYTES))
        == expected
    )


def test_upper_levels_prune_distant_nodes_and_bulk_accept_dense_cluster(spark):
    traversal = _TreeTraversal(
        table(spark, make_clustered_vectors()), 0.95, SMALL_LEAF_BYTES
    )
    leaves = {tuple(x) for x, _ in traversal.leaf_pairs.collect()}
    assert traversal.leaf_pairs.count() < 0.4 * len(leaves) ** 2
    assert traversal.in_whole_pairs().filter("n_near >= 280").count() >= 250


def test_pairs_match_brute_force_between_distinct_vectors(spark):
    distinct_vectors = np.random.default_rng(1).normal(size=(300, 3))
    vectors_df = table(spark, np.vstack([distinct_vectors, distinct_vectors[:5] * 2]))
    pairs_df, members_df = embedding_pairs(vectors_df, 0.9, leaf_bytes=SMALL_LEAF_BYTES)
    assert collect_sorted(pairs_df) == brute_force_pairs(distinct_vectors, 0.9)
    assert collect_sorted(members_df) == [(n, n % 300) for n in range(305)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1e300, 0.0]),
        (21, [1e-300, 1e-302]),
        (21, [1e-300, 1e-302]),
        (21, None),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0]),
        (23, [1.0] * 5000),
        (24, [2.0] * 5000),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(spark, rows).selectExpr(
        "*", "'x' AS vector", "'y' AS node", "'z' AS kept"
    )
    assert collect_sorted(embedding_duplicates(vectors_df)) == [
        (None, 0, None, True),
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 1, 20, True), *[(21, 1, 20, False)] * 3],
        *[(22, 0, 22, True), (23, 1, 23, True), (24, 1, 23, False)],
    ]
    assert collect_sorted(embedding_duplicates(table(spark, []))) == []


def test_report_has_one_row_per_sample_vector(spark, small):
    vectors = (
        spark.read.parquet(f"{small}/embeddings.parquet").orderBy("vec_id").collect()
    )
    edges = brute_force_pairs(np.array([row.embedding for row in vectors]), 0.95)
    report = collect_sorted(queries.embedding_duplicate_report(spark, small))
    assert (len(report), sum(row[1] for row in report)) == (
        len(vectors),
        2 * len(edges),
    )
