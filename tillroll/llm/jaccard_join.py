"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Each distinct shingle set is indexed by a prefix of its rarest shingles, extended as described
   in ``prefixes``. Sets too different in size to match go to different posting lists.
2. Short posting lists are expanded into pairs, and a pair remains a candidate only if it has the
   required number of prefix matches. Candidates are assigned to the pool of their list's leader.
   Long lists are never expanded: their documents are assigned to that pool directly. See
   ``jaccard_candidates``.
3. Pools are split into tiles of bounded size. Each task receives the texts of a tile, counts prefix
   matches per pair, and verifies the qualifying pairs against their full shingle sets. See
   ``jaccard_tiles``.

As a result, a group of near-duplicates is shuffled roughly once, not once per pair or shingle.
"""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, first, lit

from tillroll.llm import jaccard_tiles as tiles
from tillroll.llm.documents import transform_documents
from tillroll.llm.jaccard_candidates import build_candidate_pools
from tillroll.llm.prefixes import JaccardRule, ShingleOrder
from tillroll.llm.tasks import broadcast, make_text_udf
from tillroll.operators.components import connected_components
from tillroll.sources.scratch import stage

# Each counter adds one byte to the broadcast. More keep posting lists short on very large corpora.
DEFAULT_N_COUNTERS = 2**24


def jaccard_components(
    docs: DataFrame,
    rule: JaccardRule = JaccardRule(),
    n_counters: int = DEFAULT_N_COUNTERS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns (doc_id, n_shingles, component_id) for each input row, where ``component_id`` is the
    lowest id in the component. Documents share an edge if their similarity is at or above the
    threshold.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle is
    treated as a single shingle, long texts are never truncated, and null or blank texts match
    nothing. Rows that share an id count as one document with the edges of all its texts. A row with
    a null id has no edges or component. Other columns are ignored, and empty input returns no rows.
    """
    join = _SimilarityJoin(docs, rule, n_counters)
    exact_matches = join.signatures.join(
        join.originals.withColumnRenamed("doc_id", "b"), "digest"
    )
    edges = exact_matches.select(col("doc_id").alias("a"), "b").unionByName(
        tiles.find_spanning_edges(tiles.assign_initial_tiles(join.members), join.order)
    )
    components = _find_components(stage(edges))

    # The two initial tile assignments connect a large group of true duplicates. The rest of a
    # large pool must still be compared with all its members.
    large_pools = join.members.filter("n_blocks > 1")
    if not large_pools.isEmpty():
        cross_edges = tiles.find_spanning_edges(
            tiles.assign_cross_component_tiles(_relabel(large_pools, components)),
            join.order,
        )
        components = _merge_components(components, _find_components(stage(cross_edges)))
    nodes = join.signatures.select("doc_id", "n_shingles", col("doc_id").alias("node"))
    return _relabel(nodes, components).withColumnRenamed("node", "component_id")


def jaccard_pairs(
    docs: DataFrame,
    rule: JaccardRule = JaccardRule(),
    n_counters: int = DEFAULT_N_COUNTERS,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges between distinct shingle sets, and a mapping from ids to representatives.

    Edges are (a, b, similarity) with a < b, where each distinct set is represented by its lowest
    id. The second DataFrame maps each doc_id with at least one word to that ``representative``.
    A group of near-duplicates has quadratically many edges; ``jaccard_components`` finds the group
    without materialising them.
    """
    join = _SimilarityJoin(docs, rule, n_counters)
    all_pairs_tiles = tiles.assign_all_pairs_tiles(
        join.members.withColumn("settled", lit(False))
    )
    representatives = join.originals.withColumnRenamed("doc_id", "representative")
    return (
        tiles.find_all_edges(all_pairs_tiles, join.order).distinct(),
        join.signatures.join(representatives, "digest")
        .select("doc_id", "representative")
        .dropna(),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: JaccardRule = JaccardRule()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest id in each component from ``jaccard_components``.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        duplicates = jaccard_components(df, rule).filter("doc_id != component_id")
        return df.join(stage(duplicates.select("doc_id")), "doc_id", "left_anti")

    return transform_documents(docs, deduplicate)


class _SimilarityJoin:
    """Candidate generation for the similarity join.

    ``signatures`` holds each row's shingle count and set digest, ``originals`` the lowest id per
    digest, and ``members`` the texts in each pool. Any two matching ``originals`` share a pool.
    """

    def __init__(self, docs: DataFrame, rule: JaccardRule, n_counters: int) -> None:
        texts = docs.select(col("doc_id").cast("long"), "text")
        self.order = broadcast(
            docs.sparkSession, ShingleOrder.count(texts, rule, n_counters)
        )
        signatures = stage(
            texts.select("doc_id", self._sign().alias("it")).select("doc_id", "it.*")
        )
        self.signatures = signatures.select("doc_id", "n_shingles", "digest")
        by_digest = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
            "digest"
        )
        min_doc_id = F.min("doc_id").alias("doc_id")
        self.originals = stage(by_digest.agg(min_doc_id))
        set_columns = (
            first(name).alias(name) for name in ("n_shingles", "matches", "prefix")
        )
        distinct_sets = by_digest.agg(min_doc_id, *set_columns)
        members = tiles.with_pool_stats(
            stage(build_candidate_pools(distinct_sets, rule))
        )
        self.members = stage(
            members.join(texts, "doc_id").withColumn("node", col("doc_id"))
        )

    def _sign(self) -> Column:
        broadcast_order = self.order

        def compute_signatures(texts: list[bytes]) -> Iterator[tuple]:
            order = broadcast_order.value
            for tokens in order.sets(texts):
                required_matches = order.matches(tokens)
                prefix = tokens[: order.rule.spare(len(tokens)) + required_matches]
                yield len(tokens), xxhash.xxh3_128_digest(
                    tokens
                ), required_matches, prefix.view(np.int64)

        signature_schema = "struct<n_shingles bigint, digest binary, matches int, prefix array<bigint>>"
        return make_text_udf(compute_signatures, signature_schema)("text")


def _find_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in ``edges`` that is connected to a lower id."""
    nodes = (
        edges.filter("a != b").select(explode(array("a", "b")).alias("node")).distinct()
    )
    return stage(connected_components(nodes, edges).filter("node != component"))


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("node", coalesce("component", "node")).select(*df.columns)


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Update ``components`` with ``merges`` among component ids and previously unassigned ids."""
    return (
        _relabel(components.toDF("member", "node"), merges)
        .toDF(*components.columns)
        .union(merges)
    )
