"""Tests that the prefix-filtered Jaccard join has no false negatives or false positives."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    mutate_words,
    reference_components,
    random_words,
    text_of,
)
from tillroll.llm import jaccard_tiles, queries, sql
from tillroll.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tillroll.llm.prefixes import (
    MAX_MATCHES,
    JaccardRule,
    ShingleOrder,
    quantize_frequencies,
)


def make_near_duplicate_corpus() -> list[str]:
    """Generate near-duplicate clusters with similarities around the threshold.

    Includes a cluster without its original text, a transitive chain and accidental overlaps.
    """
    rng = random.Random(0)
    footer = random_words(99, 30)
    texts = [
        mutate_words(random_words(1, 120), n, rng.randrange(5)) for n in range(110)
    ]
    texts += [mutate_words(random_words(2, 90), n, 1) for n in range(60)]
    texts += [
        mutate_words(random_words(10 + n % 25, 20 + n % 25 * 9), n, n % 3) + footer
        for n in range(90)
    ]
    texts += [random_words(3, 200)[3 * n :][:100] for n in range(25)]
    texts += [random_words(n, rng.randrange(12), vocabulary=2) for n in range(60)]
    rng.shuffle(texts)
    return [text_of(words) for words in texts]


def shingles(text: str, width: int) -> frozenset:
    words = text.split()
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[n : n + width]) for n in range(n_shingles))


def brute_force_pairs(
    shingle_sets: dict[int, frozenset], threshold_pct: int
) -> list[tuple[int, int, float]]:
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(shingle_sets.items()), 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]


@pytest.mark.parametrize(
    ("rule", "n_counters", "block"),
    [(JaccardRule(3, 90), 2**16, 8), (JaccardRule(), 64, 256)],
)
def test_components_match_brute_force(spark, monkeypatch, rule, n_counters, block):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_DOCUMENTS", block)
    texts = dict(enumerate(make_near_duplicate_corpus()))
    shingle_sets = {n: shingles(text, rule.width) for n, text in texts.items()}
    component_ids = reference_components(
        shingle_sets,
        (pair[:2] for pair in brute_force_pairs(shingle_sets, rule.percent)),
    )
    components_df = jaccard_components(
        make_documents_df(spark, texts.items()), rule, n_counters
    )
    assert collect_sorted(components_df) == [
        (n, len(shingle_sets[n]), component_ids[n]) for n in shingle_sets
    ]


def test_pairs_match_brute_force_between_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "BLOCK_DOCUMENTS", 16)
    texts = dict(enumerate(make_near_duplicate_corpus()))
    shingle_sets = {n: shingles(text, 3) for n, text in texts.items() if text}
    min_id_by_set = {s: n for n, s in reversed(shingle_sets.items())}
    pairs_df, members_df = jaccard_pairs(
        make_documents_df(spark, texts.items()), JaccardRule(3, 85), 2**16
    )
    assert collect_sorted(pairs_df) == brute_force_pairs(
        {n: s for s, n in min_id_by_set.items()}, 85
    )
    assert collect_sorted(members_df) == [
        (n, min_id_by_set[s]) for n, s in shingle_sets.items()
    ]


def test_report_matches_sql_on_sample_corpus(spark, medium):
    assert assert_matches_sql(
        queries.near_copy_report(spark, medium), medium, sql.NEAR_DUPLICATE_COMPONENTS
    )


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    rule = JaccardRule(3, 90)
    footer = random_words(1, 200)
    counters = np.zeros(2**20, np.float32)
    counters[rule.shingles([text_of(footer).encode()])[0] % len(counters)] = 10_000
    order = ShingleOrder(rule, quantize_frequencies(counters))
    texts = [
        random_words(2, 224),
        random_words(2, 24) + footer,
        random_words(2, 23) + footer,
        random_words(2, 5),
    ]
    shingle_sets = order.sets([text_of(words).encode() for words in texts])
    assert list(map(order.matches, shingle_sets)) == [MAX_MATCHES, 2, 1, 1]


def test_handles_edge_case_rows_threshold_boundary_and_very_long_texts(spark):
    long_words = random_words(1, 100_000)
    short_words = random_words(2, 12)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, " "),
        (None, "a b"),
        (5, "A\tb"),
        (5, "A\tb"),
    ]
    rows += [(6, "a b"), (6, "other"), (7, "other"), (8, "É"), (9, "é")]
    rows += [
        (10, text_of(short_words)),
        (11, text_of(short_words[:-1])),
        (12, text_of(short_words[2:])),
    ]
    rows += [
        (13, text_of(long_words)),
        (14, text_of(long_words[9000:])),
        (15, text_of(long_words[:80_000])),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, rows, clashing=True), JaccardRule(3, 90)
    )
    retained_ids = [doc_id for (doc_id,) in collect_sorted(deduped_df.select("doc_id"))]
    assert retained_ids == [None, 1, 2, 3, 4, 5, 5, 8, 9, 10, 12, 13, 15]
    assert_colliding_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert collect_sorted(jaccard_components(make_documents_df(spark, []))) == []
