"""Tests that duplicate lines are kept in only one document, with the result encoded as bitmaps."""

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_document_table,
    make_documents_df,
    write_corpus,
)
from tillroll.llm import queries, sql
from tillroll.llm.line_dedup import (
    apply_bitmaps,
    drop_repeated_lines,
    build_keep_bitmaps,
)

FOOTER = "subscribe to our news"
SHORT = "é" * 19
TWICE = "this is in two documents"
DOCS = [
    (-1, f"first\n{FOOTER}\n\n{SHORT}\n{TWICE}\n{TWICE}\n{FOOTER}"),
    (2, f" \t{FOOTER.upper()}\r\n{SHORT}\n{TWICE}\n"),
    (3, FOOTER),
    (4, f"{FOOTER}\n{SHORT}\n{FOOTER}"),
    (5, None),
    (6, ""),
    (7, f"\xa0{FOOTER}"),
]


def test_report_matches_sql_on_sample_corpus(spark, medium):
    report_df = queries.repeated_line_report(spark, medium)
    assert assert_matches_sql(report_df, medium, sql.REPEATED_LINES)


def test_report_matches_sql_with_skewed_line_frequencies(spark, tmp_path, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_docs = [
        (n, f"{FOOTER}\n{'é' * 19}{n % 170}\nline {n:020}") for n in range(10, 400)
    ]
    data_dir = write_corpus(tmp_path, documents=make_document_table(DOCS + skewed_docs))
    assert_matches_sql(
        queries.repeated_line_report(spark, data_dir), data_dir, sql.REPEATED_LINES
    )


def test_bitmaps_run_length_encode_kept_lines_and_exclude_text(spark):
    bitmaps_df = build_keep_bitmaps(make_documents_df(spark, DOCS))
    assert "text" not in bitmaps_df.columns
    assert collect_sorted(bitmaps_df.drop("text_key"))[:5] == [
        (-1, 7, 2, [(0, 1), (2, 4)]),
        (2, 4, 1, [(1, 3)]),
        (3, 1, 1, []),
        (4, 3, 0, [(0, 3)]),
        (5, 1, 0, [(0, 1)]),
    ]
    modified_df = make_documents_df(spark, [(3, "written anew")])
    assert collect_sorted(apply_bitmaps(modified_df, bitmaps_df)) == [
        (3, "written anew", None, None)
    ]


def test_handles_edge_case_rows_and_very_long_text(spark):
    unique_lines = [f"line {n:020}" for n in range(30_000)]
    long_text = f"\n{FOOTER}\n".join(unique_lines)
    rows = [(1, TWICE)] * 3 + [(2, TWICE), (None, TWICE), (None, FOOTER), (9, None)]
    rows += [(3, long_text), (4, FOOTER), (4, FOOTER), (4, "same id"), (5, FOOTER)]
    deduped_df = drop_repeated_lines(make_documents_df(spark, rows, clashing=True))
    assert collect_sorted(deduped_df.select("doc_id", "text")) == [
        *[
            (None, FOOTER),
            (None, TWICE),
            (1, TWICE),
            (1, TWICE),
            (1, TWICE),
            (2, TWICE),
        ],
        *[
            (3, "\n".join(unique_lines)),
            (4, ""),
            (4, ""),
            (4, "same id"),
            (5, FOOTER),
            (9, None),
        ],
    ]
    assert_colliding_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert collect_sorted(drop_repeated_lines(make_documents_df(spark, []))) == []
