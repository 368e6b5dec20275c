"""Tests for substring deduplication: chaining and alignment against brute force, and injected duplicates on Spark."""

import random
import re

import numpy as np
import pytest

from tests.compare import get_executed_plan, collect_sorted
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    mutate_words,
    random_words,
    text_of,
)
from tests.work import capture_workload_metrics
from tillroll.llm import chaining, later_holders, queries
from tillroll.llm.chaining import (
    GAP_PENALTY,
    Anchor,
    align_chain,
    compute_chain_scores,
    edit_distance,
)
from tillroll.llm.substring_dedup import (
    PassageRule,
    remove_repeated_passages,
    find_repeated_passages,
)
from tillroll.llm.words import ALPHANUMERIC_TABLE


def levenshtein(left, right) -> int:
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left):
        row = [i + 1]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def test_chain_scores_match_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        anchor_args = [
            (*rng.choices(range(600), k=2), rng.randrange(1, 30)) for _ in range(40)
        ]
        anchors, expected = sorted(Anchor(*args) for args in anchor_args), []
        for anchor in anchors:
            predecessor_scores = [
                score
                - GAP_PENALTY
                * (anchor.at - prev.stop + anchor.source_at - prev.source_stop)
                for prev, score in zip(anchors, expected)
                if prev.stop <= anchor.at and prev.source_stop <= anchor.source_at
            ]
            expected.append(anchor.length + max([0, *predecessor_scores]))
        assert compute_chain_scores(anchors)[0] == pytest.approx(expected)


def test_edit_distance_matches_levenshtein_up_to_limit():
    rng = random.Random(0)
    for _ in range(2000):
        left, right = (rng.choices("abc", k=rng.randrange(10)) for _ in range(2))
        expected = levenshtein(left, right)
        assert edit_distance(left, right, 5) == (expected if expected <= 5 else None)


def test_alignment_splits_at_unmatched_text_and_ignores_false_anchor():
    source = random_words(1, 200)
    words = source[:80] + random_words(2, 40) + source[120:]
    chain = [Anchor(10, 10, 8), Anchor(90, 90, 8), Anchor(150, 150, 8)]
    passages = list(align_chain(chain, words, source, 0.2))
    assert passages == [(0, 80, 0, 80, 0), (120, 200, 120, 200, 0)]


def test_removes_exact_edited_and_moved_passages_from_later_documents(spark):
    original = random_words(1, 1000)
    fuzzy = (
        original[300:305]
        + mutate_words(original[305:400], 1, 4)
        + ["new"]
        + original[400:440]
    )
    fuzzy += original[442:500]
    texts = {
        1: text_of(original),
        2: "Ünïcode: " + ",\n".join(original[100:150]).upper() + " (end)",
        3: text_of(["own"] * 10, fuzzy, ["own"] * 10),
        4: text_of(original[900:], ["between"], original[:100]),
        5: text_of(random_words(5, 100), original[600:630], random_words(6, 100)),
    }
    docs = make_documents_df(spark, texts.items())
    deduped = {row.doc_id: row for row in remove_repeated_passages(docs).collect()}
    assert [deduped[n].text for n in texts] == [
        *[texts[1], "Ünïcode:  (end)", "own " * 10 + " own" * 10, " between ", texts[5]]
    ]
    assert [passage[2:] for passage in deduped[3].passages] == [
        (1, 10, 209, 300, 500, 7)
    ]
    assert [deduped[n].n_repeated for n in texts] == [0, 50, 199, 200, 0]


def test_finds_common_passage_when_first_document_has_only_fragments(spark):
    common = random_words(0, 50)
    fragments = [
        word
        for n in range(0, 30, 3)
        for word in (*common[n : n + 25], *random_words(n + 500, 40))
    ]
    rows = [(0, text_of(fragments))]
    rows += [
        (n, text_of(random_words(n, n % 40), common, random_words(1000 + n, 30)))
        for n in range(1, 300)
    ]
    actual = find_repeated_passages(make_documents_df(spark, rows))
    assert collect_sorted(
        actual.select("doc_id", "n_repeated", "passages.source_doc_id")
    ) == [
        *[(0, 0, []), (1, 0, [])],
        *[(n, 50, [1]) for n in range(2, 300)],
    ]


def test_finds_edited_passage_when_lower_doc_ids_contain_its_fragments(
    spark, monkeypatch
):
    monkeypatch.setattr("tillroll.llm.later_holders.BLOCK_HOLDERS", 16)
    rows, expected = [], []
    for case, (docs_per_fragment, n_tail, n_changed) in enumerate(
        [(1, 30, 1), (40, 30, 1), (3, 6, 1), (3, 34, 7)] * 3
    ):
        head, base_id = random_words(3 * case, 30), 1000 * case
        tail = random_words(3 * case + 1, n_tail)
        for n, fragment in enumerate([head, tail] * docs_per_fragment):
            rows.append(
                (base_id + n, text_of(fragment, random_words(100 + base_id + n, 20)))
            )
        rows.append((base_id + 500, text_of(head, ["x"] * n_changed, tail)))
        rows.append((base_id + 900, text_of(head, ["y"] * n_changed, tail)))
        rows.append((base_id + 901, text_of(head, ["z"] * n_changed, tail)))
        expected += [
            (base_id + n, 30 + n_changed + n_tail, [base_id + 500]) for n in (900, 901)
        ]
    actual = find_repeated_passages(make_documents_df(spark, rows)).filter(
        "n_repeated > 0"
    )
    assert (
        collect_sorted(actual.select("doc_id", "n_repeated", "passages.source_doc_id"))
        == expected
    )


def test_shuffle_for_common_edited_passage_scales_linearly_with_document_count(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("tillroll.llm.later_holders.BLOCK_HOLDERS", 16)
    head = random_words(0, 30)
    tail = random_words(1, 30)
    shuffle_counts = []
    for n_docs in (200, 800):
        rows = [(0, text_of(head)), (1, text_of(tail))]
        rows += [(n, text_of(head, [f"x{n}"], tail)) for n in range(2, n_docs)]
        (log_folder := tmp_path / str(n_docs)).mkdir()
        with capture_workload_metrics(spark, log_folder) as metrics:
            actual = find_repeated_passages(make_documents_df(spark, rows))
            actual = collect_sorted(
                actual.select("doc_id", "n_repeated", "passages.source_doc_id")
            )
        assert actual == [(n, 61, [2]) if n > 2 else (n, 0, []) for n in range(n_docs)]
        shuffle_counts.append(metrics.rows_shuffled)
    assert shuffle_counts[1] < 4.5 * shuffle_counts[0]


def test_short_single_word_runs_are_not_aligned_at_every_offset(monkeypatch):
    align_calls = []
    monkeypatch.setattr(
        later_holders, "align_chain", lambda chain, *_: align_calls.append(chain) or []
    )
    doc_tokens, source_tokens = tokens = np.arange(1, 345, dtype=np.uint32).reshape(
        2, -1
    )
    tokens[:, 70:100], tokens[:, 165:170] = 1000, 2000
    search = later_holders._Search(PassageRule())
    assert (
        search._chain_through_seed(doc_tokens.tobytes(), source_tokens.tobytes())
        is None
    )
    assert len(align_calls) == 1


@pytest.mark.parametrize("max_error", [0.1, 0.2, 0.3])
def test_pruning_end_extensions_does_not_change_passages(monkeypatch, max_error):
    rng, cases = random.Random(0), []
    for seed in range(500):
        source = random_words(seed, rng.randrange(1, 80), rng.choice([2, 10, 1000]))
        words = list(source)
        for _ in range(rng.randrange(10)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(4)] = ["new"] * rng.randrange(4)
        anchor = Anchor(len(words), len(source), 1)
        cases.append(
            ([anchor], *([*seq[::-1], "middle", *seq] for seq in (words, source)))
        )
    with_pruning = [list(align_chain(*case, max_error)) for case in cases]
    monkeypatch.setattr(chaining, "_may_pay", lambda *_: True)
    assert with_pruning == [list(align_chain(*case, max_error)) for case in cases]


def test_sample_corpus_report_finds_all_exact_repeats_and_only_valid_passages(
    spark, medium
):
    texts = dict(
        collect_sorted(
            spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
        )
    )
    words = {
        n: text.encode().translate(ALPHANUMERIC_TABLE).split()
        for n, text in texts.items()
    }
    first_doc_by_window, ids_with_repeats = {}, set()
    for n, doc_words in words.items():
        windows = [
            hash(tuple(doc_words[start : start + 50]))
            for start in range(len(doc_words) - 49)
        ]
        if {first_doc_by_window.setdefault(window, n) for window in windows} - {n}:
            ids_with_repeats.add(n)

    report = queries.repeated_passage_report(spark, medium).collect()
    assert set() < ids_with_repeats <= {row.doc_id for row in report if row.has_repeats}
    for row in report:
        for passage in row.passages:
            passage_words = words[row.doc_id][passage.first_word : passage.stop_word]
            source_words = words[passage.source_doc_id][
                passage.source_first_word : passage.source_stop_word
            ]
            assert (
                edit_distance(passage_words, source_words, passage.n_edits) is not None
            )
            assert passage.source_doc_id < row.doc_id and passage.n_edits <= 0.2 * len(
                passage_words
            )


def test_report_shuffles_text_column_once(spark, small):
    plan = get_executed_plan(queries.repeated_passage_report(spark, small))
    assert len(re.findall(r"FileScan.*text#", plan)) == 1


def test_handles_edge_case_rows_and_long_texts(spark):
    passage = text_of(random_words(1, 60))
    long_doc_words = random_words(2, 120_000)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, passage),
        (2, passage),
        (2, "other"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, text_of(long_doc_words)),
        (6, text_of(mutate_words(long_doc_words[1:], 1, 300))),
    ]
    rows += [(7, "again " * 5000), (8, "again " * 3000)]
    deduped = remove_repeated_passages(make_documents_df(spark, rows, clashing=True))
    assert collect_sorted(deduped.select("doc_id", "text")) == [
        *[(None, passage), (1, passage), (1, passage), (2, ""), (2, ""), (2, "other")],
        *[(3, None), (4, ""), rows[8], (6, ""), rows[10], (8, " ")],
    ]
    assert_colliding_columns_preserved(deduped)
    assert collect_sorted(remove_repeated_passages(make_documents_df(spark, []))) == []
