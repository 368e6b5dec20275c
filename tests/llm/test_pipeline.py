"""Tests that every corpus pipeline stage is applied. The texts and the toxic term are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import collect_sorted
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_document_table,
    mutate_words,
    random_words,
    text_of,
    write_corpus,
)
from tillroll.sources.scratch import stage

FOOTER = "subscribe to our newsletter today"
CLEAN_DOCS = [(n, text_of(random_words(n, 100, 2000))) for n in range(100)]
TOXIC_DOCS = [
    (n, text_of(random_words(n, 100, 2000), ["grumbak"] * 2)) for n in range(100, 115)
]
FOOTER_DOCS = [
    (n, f"{text_of(random_words(n, 100))}\n{FOOTER}") for n in (200, 201, 202)
]
NEAR_DUPLICATE_DOC = (300, text_of(mutate_words(random_words(0, 100, 2000), 1, 1)))
CONTAMINATED_DOC = (400, text_of(random_words(400, 100), random_words(-1000, 20)))
EDGE_CASE_DOCS = [
    (500, None),
    (501, ""),
    (None, "no id"),
    (502, "twice"),
    (502, "twice"),
]
EDGE_CASE_DOCS += [(503, text_of(random_words(503, 100_000)))]


def write_pipeline_inputs(folder, docs: list[tuple]) -> str:
    table = make_document_table(docs)
    columns = {
        "lang": pa.nulls(len(docs), pa.string()),
        "source": pa.array(
            [["web", "books", None][n % 3] for n in range(len(docs))], pa.string()
        ),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in docs], pa.int64()
        ),
    }
    label_rows = [
        {"doc_id": n, "toxic": int(n >= 100)} for n, _ in CLEAN_DOCS + TOXIC_DOCS[:-3]
    ]
    return write_corpus(
        folder,
        documents=pa.table(
            {"doc_id": table["doc_id"], "text": table["text"]} | columns
        ),
        labels=pa.Table.from_pylist(label_rows),
        benchmark=make_document_table(
            [(1, text_of(random_words(-1000, 20)))], "item_id"
        ),
    )


def test_chained_stages_change_only_expected_rows_and_preserve_columns(spark, tmp_path):
    folder = write_pipeline_inputs(
        tmp_path,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *FOOTER_DOCS,
            NEAR_DUPLICATE_DOC,
            CONTAMINATED_DOC,
            *EDGE_CASE_DOCS,
        ],
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS, "spans", "n_lines"]}
    )
    columns, changed_ids = docs.columns, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = stage(transform(spark, docs, folder))
        changed_df = input_df.select("doc_id", "text").exceptAll(
            docs.select("doc_id", "text")
        )
        changed_ids.append([doc_id for doc_id, _ in collect_sorted(changed_df)])
        assert docs.columns == columns
    assert changed_ids == [[n for n, _ in TOXIC_DOCS], [200, 201], [300], [400]]
    assert docs.filter("NOT n_chars <=> length(text) OR spans != 'spans'").isEmpty()

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert mixed.columns == [*columns, "copy"]
    assert (
        mixed.drop("copy").subtract(docs).isEmpty()
        and mixed.agg(F.max("copy")).first()[0] == 3
    )


@pytest.mark.parametrize(
    "docs", [[], CLEAN_DOCS[:1] + TOXIC_DOCS + [NEAR_DUPLICATE_DOC]]
)
def test_run_applies_all_stages(spark, tmp_path, docs):
    mixed = corpus_pipeline.run(
        spark, write_pipeline_inputs(tmp_path, docs + CLEAN_DOCS[1:] * bool(docs))
    )
    output_ids = {doc_id for (doc_id,) in collect_sorted(mixed.select("doc_id"))}
    assert output_ids <= {n for n, _ in CLEAN_DOCS} and bool(output_ids) == bool(docs)
