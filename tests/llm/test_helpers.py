"""Tests for tokenization, text slicing, union-find and first occurrences of duplicate keys."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.compare import collect_sorted
from tests.llm.corpora import reference_components, random_words, text_of
from tillroll.llm.forest import UnionFind
from tillroll.llm.occurrences import find_first_occurrences
from tillroll.llm.tasks import SLICE_BYTES, iter_text_slices
from tillroll.llm.words import ALPHANUMERIC_TABLE, NON_SPACE_TABLE, TokenizedTexts

WORD_PATTERNS = {
    ALPHANUMERIC_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    NON_SPACE_TABLE: r"[^\x20\x09-\x0D]+",
}


@examples(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaaAb0 ,\x00\n\x1cÉ\xa0😀", max_size=60)),
    st.sampled_from([*WORD_PATTERNS]),
)
def test_tokens_offsets_and_hashes_match_regex_reference(texts, alphabet):
    tokens = TokenizedTexts([text.encode() for text in texts], alphabet)
    seen = set()
    for text_index, text in enumerate(texts):
        matches = list(re.finditer(WORD_PATTERNS[alphabet], text.replace("A", "a")))
        token_spans = [(n, n + 1) for n in range(tokens.counts[text_index])]
        assert tokens.code_points(text_index, token_spans) == [
            match.span() for match in matches
        ]
        for width in (1, 2, 3):
            for n in range(len(matches) - width + 1):
                ngram = tuple(match[0] for match in matches[n : n + width])
                seen.add((ngram, tokens.windows(width)[tokens.bounds[text_index] + n]))
    assert len(seen) == len(dict(seen)) == len(set(dict(seen).values()))


def test_sufficiently_long_overlap_guarantees_shared_fingerprint():
    for seed in range(200):
        shared_words = random_words(seed, 8 + 16 - 1)
        texts = [
            text_of(random_words(-seed, seed % 30), shared_words),
            "",
            text_of(shared_words, random_words(999, 40)),
        ]
        tokens = TokenizedTexts([text.encode() for text in texts], ALPHANUMERIC_TABLE)
        positions, hashes = tokens.fingerprints(8, 16)
        text_indices = tokens.text_of(positions)
        assert set(hashes[text_indices == 0]) & set(hashes[text_indices == 2])
        assert (tokens.with_room(positions, 8) == positions).all()


def test_repetitive_text_does_not_inflate_fingerprint_count():
    positions, _ = TokenizedTexts([b"again " * 1607], ALPHANUMERIC_TABLE).fingerprints(
        8, 16
    )
    assert len(positions) == 100


def test_slices_respect_size_limit_unless_single_text_exceeds_it():
    chunk = b"x" * (SLICE_BYTES // 3)
    texts = pa.array([chunk, chunk, chunk, chunk, chunk * 5, b"", b""])
    assert list(iter_text_slices(texts)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 7),
    ]


def test_union_find_matches_reference_components():
    endpoints = np.random.default_rng(0).integers(300, size=(2, 220))
    union_find = UnionFind(np.arange(300))
    union_find.link(*endpoints)
    expected = reference_components(range(300), endpoints.T.tolist())
    assert dict(union_find.edges()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_finds_first_occurrences_across_batches_and_partitions(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(0 if n % 3 == 0 else n * n % 211, n % 50, n % 4) for n in range(600)]
    by_key = defaultdict(list)
    for key, *occurrence in rows:
        by_key[key].append(tuple(occurrence))
    holder_counts = {key: len(dict(occurrences)) for key, occurrences in by_key.items()}
    expected = [(*row, min(by_key[row[0]]), holder_counts[row[0]]) for row in rows]

    df = spark.createDataFrame(rows, "key long, holder long, place long")
    result_df = find_first_occurrences(df, "key", "holder", min_holders=4)
    assert (
        collect_sorted(result_df)
        == sorted(row for row in expected if row[-1] >= 4)
        != sorted(expected)
    )
