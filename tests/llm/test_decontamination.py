"""Tests that benchmark n-grams are detected at any position, with no false positives."""

import numpy as np

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_document_table,
    make_documents_df,
    random_words,
    text_of,
    write_corpus,
)
from tillroll.llm import queries, sql
from tillroll.llm.decontamination import (
    WindowIndex,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tillroll.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts

QUESTION = random_words(1, 20)
BENCHMARK_ITEMS = [
    (9, text_of(QUESTION)),
    (10, text_of(QUESTION[5:])),
    (10, text_of(QUESTION[5:])),
    (11, "Wie spät?"),
    (12, "?!"),
    (13, None),
    (None, "nameless item"),
]
DOCS = [
    (1, "Ünder: " + ", ".join(QUESTION).upper() + " - end"),
    (2, text_of(QUESTION[:12], ["other"], QUESTION[12:])),
    (3, text_of(random_words(3, 38), ["wie", "spät"])),
    (4, text_of(random_words(4, 39), ["wie", "spät"])),
    (5, text_of(random_words(5, 120_000), QUESTION[:13])),
    (6, "WIE SPÄT"),
    (7, None),
    (8, ""),
    (9, "a nameless item"),
    (10, text_of(QUESTION[:7])),
    (11, text_of(QUESTION[7:13])),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(make_document_table(items, "item_id"))


def test_report_matches_sql_on_sample_corpus(spark, small):
    assert assert_matches_sql(
        queries.contamination_report(spark, small), small, sql.CONTAMINATION
    )


def test_report_matches_sql_on_edge_case_rows(spark, tmp_path):
    short_docs = [row for row in DOCS if row[0] != 5]
    tables = {
        "documents": make_document_table(short_docs),
        "benchmark": make_document_table(BENCHMARK_ITEMS, "item_id"),
    }
    data_dir = write_corpus(tmp_path, **tables)
    assert_matches_sql(
        queries.contamination_report(spark, data_dir), data_dir, sql.CONTAMINATION
    )


def test_hits_and_threshold_are_independent_of_shard_count(spark):
    input_dfs = make_documents_df(spark, DOCS), make_benchmark_df(spark)
    unsharded_df, sharded_df = (
        find_contamination(*input_dfs, shard_bytes=n) for n in (10**6, 150)
    )
    assert collect_sorted(unsharded_df.drop("text")) == collect_sorted(
        sharded_df.drop("text")
    )
    hits_df = unsharded_df.filter("n_hit > 0")
    assert collect_sorted(
        hits_df.select("doc_id", "n_hit", "item_ids", "contaminated")
    ) == [
        (1, 20, ["10", "9"], True),
        (3, 2, ["11"], True),
        (4, 2, ["11"], False),
        (5, 13, ["9"], False),
        (9, 2, [], True),
    ]


def test_removes_spans_by_code_point_and_preserves_clean_texts(spark):
    cleaned = dict(
        collect_sorted(
            remove_contaminated_spans(
                make_documents_df(spark, DOCS), make_benchmark_df(spark)
            )
        )
    )
    assert (cleaned[1], cleaned[9], cleaned[7], cleaned[8], cleaned[2]) == (
        "Ünder:  - end",
        "a ",
        None,
        "",
        DOCS[1][1],
    )


def test_filters_duplicate_and_null_id_rows_independently_and_preserves_columns(spark):
    rows = [(1, "wie spät"), (1, "fine"), (1, "fine"), (None, "wie spät"), (None, None)]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows, clashing=True), make_benchmark_df(spark)
    )
    assert collect_sorted(clean_df.select("doc_id", "text")) == [
        (None, None),
        (1, "fine"),
        (1, "fine"),
    ]
    assert_colliding_columns_preserved(clean_df)


def test_empty_tables(spark):
    assert (
        collect_sorted(
            drop_contaminated(make_documents_df(spark, []), make_benchmark_df(spark))
        )
        == []
    )
    assert drop_contaminated(
        make_documents_df(spark, DOCS), make_benchmark_df(spark, [])
    ).count() == len(DOCS)


def test_hash_collision_is_not_a_hit(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "windows",
        lambda self, width: np.zeros(self.bounds[-1], "uint64"),
    )
    index = WindowIndex(["1"], [b"two words"], 13)
    hits = index.hits(TokenizedTexts([b"other words, two words"], ALPHANUMERIC_TABLE))
    assert list(hits) == [(0, (2, 4), {"1"})]
