"""Group shingle sets into candidate pools by prefix, so that any two matching sets share a pool."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.occurrences import find_first_occurrences
from tillroll.llm.prefixes import JaccardRule

# Posting lists up to this length are expanded into pairs. Longer ones go to the tiles unexpanded.
SHORT_POSTING_LIST_SIZE = 16


def build_candidate_pools(shingle_sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return (pool, doc_id, size, centrality) for all candidate documents.

    A pool is identified by the leader of a posting list, which is its smallest set. Centrality is
    higher for documents that share more of their prefix with other documents.
    """
    # The leader requires the least overlap of any set on its list, so it gives a safe lower bound.
    size_sum = col("size") + col("first.size")
    shared_postings = (
        find_first_occurrences(_postings(shingle_sets, rule), "list", "doc_id")
        .withColumns(
            {"reach": _reach(col("matches")), "member": struct("doc_id", "size")}
        )
        .filter(rule.suffices(col("reach"), size_sum))
    )
    is_long_list = col("n_holders") > SHORT_POSTING_LIST_SIZE
    list_candidates = shared_postings.select(
        "member",
        when(is_long_list, col("first.doc_id")).alias("pool"),
        rule.suffices(_reach(lit(1)), size_sum).alias("can_link"),
    )
    pair_candidates = _filter_pairs_by_match_count(
        shared_postings.filter(~is_long_list), rule
    )
    return (
        list_candidates.unionByName(pair_candidates, allowMissingColumns=True)
        .groupBy("member")
        .agg(
            collect_set("pool").alias("pools"),
            bool_or("can_link").alias("can_link"),
            (count("pool") / col("member.size")).alias("centrality"),
        )
        .filter("can_link")
        .select(explode("pools").alias("pool"), "member.*", "centrality")
    )


def _postings(shingle_sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return a posting for each prefix token, with ``list`` keyed by token and set size bucket.

    Matching sets are at most one bucket apart, so each set is also posted to the next bucket with
    ``guest`` set. Sets there are larger and require more overlap, so about half the prefix is enough.
    """
    size_bucket = floor(log("size") / (math.log(100 / rule.percent) + 1e-6))
    list_key = xxhash64("token", size_bucket + col("guest").cast("long"))
    return (
        shingle_sets.withColumn("size", col("n_shingles"))
        .select(
            "size", "doc_id", "matches", posexplode("prefix").alias("position", "token")
        )
        .withColumn("guest", explode(lit([False, True])))
        .filter(~col("guest") | rule.suffices(_reach(col("matches")), 2 * col("size")))
        .withColumn("list", list_key)
        .drop("token")
    )


def _reach(n_matches: Column) -> Column:
    """Return a pair's maximum overlap if this posting is among its first ``n_matches`` matches."""
    return least("size", col("size") - col("position") + n_matches - 1)


def _filter_pairs_by_match_count(postings: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return (pool, member) for both sides of each pair with enough matches in ``postings``."""
    return (
        postings.alias("x")
        .join(postings.alias("y"), "list")
        .filter("x.doc_id < y.doc_id AND NOT (x.guest AND y.guest)")
        .filter(
            rule.suffices(least("x.reach", "y.reach"), col("x.size") + col("y.size"))
        )
        .groupBy(array("x.member", "y.member").alias("pair"))
        .agg(
            (count("*") >= F.min(least("x.matches", "y.matches"))).alias("enough"),
            F.min("x.first")["doc_id"].alias("pool"),
        )
        .filter("enough")
        .select("pool", explode("pair").alias("member"))
    )
