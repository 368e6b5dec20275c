"""Tests for source mixing: per-source targets are met and document sampling is unbiased."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tests.compare import collect_sorted
from tests.llm.corpora import assert_colliding_columns_preserved, make_documents_df
from tillroll.llm import mixing, queries
from tillroll.llm.mixing import mix_sources, plan_mix


def make_sized_documents(spark, sizes):
    """Build a documents DataFrame from (source, word count) pairs."""
    rows = [(n, source, " w" * size) for n, (source, size) in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def collect_targets(plan) -> dict:
    return dict(collect_sorted(plan.select("document.source", "target").distinct()))


def test_weights_follow_code_point_order_and_excess_is_redistributed(spark):
    docs = make_sized_documents(spark, [("Z", 500), ("a", 10), ("é", 130), (None, 360)])
    # "a" is capped first; redistributing its excess then pushes "é" to its own cap.
    expected = {"Z": 290, "a": 30, "é": 390, None: 290}
    assert collect_targets(plan_mix(docs, (1, 2, 3))) == pytest.approx(expected)
    named_plan = plan_mix(docs, {"Z": 1, None: 3}, volume=0.5)
    assert collect_targets(named_plan) == pytest.approx(
        {"Z": 125, "a": 0, "é": 0, None: 375}
    )


def test_three_level_tree_meets_targets_without_size_bias(spark):
    docs = spark.range(15_000).selectExpr(
        "id AS doc_id",
        "IF(id < 9000, 'hot', 'rest') AS source",
        "repeat(' w', 1 + id % 3 * 20) AS text",
    )
    plan = plan_mix(docs, {"hot": 1, "rest": 3})
    totals_df = plan.groupBy("document.source", "target").agg(
        F.sum(col("copies") * col("size"))
    )
    assert all(
        abs(n_words - target) <= 41 / 2
        for _, target, n_words in collect_sorted(totals_df)
    )

    rates = {"hot": 0.25 / 0.6, "rest": 0.75 / 0.4}
    copy_stats = F.min("copies"), F.max("copies"), avg("copies")
    for source, _, min_copies, max_copies, avg_copies in collect_sorted(
        plan.groupBy("document.source", "size").agg(*copy_stats)
    ):
        assert (min_copies, max_copies) == (int(rates[source]), int(rates[source]) + 1)
        assert avg_copies == pytest.approx(rates[source], abs=0.03)

    assert collect_sorted(plan) == collect_sorted(
        plan_mix(docs.repartition(5), {"hot": 1, "rest": 3})
    )
    assert collect_sorted(plan) != collect_sorted(
        plan_mix(docs, {"hot": 1, "rest": 3}, seed=1)
    )


def test_sample_corpus_report_meets_targets_without_python_udfs(
    spark, medium, monkeypatch
):
    captured_dfs, original_stage = [], mixing.stage
    monkeypatch.setattr(
        mixing, "stage", lambda df: captured_dfs.append(df) or original_stage(df)
    )
    captured_dfs.append(report := queries.source_mix(spark, medium))
    for df in captured_dfs:
        assert not re.search("Python|Pandas|Arrow", df._jdf.queryExecution().toString())

    docs = {
        row.doc_id: row
        for row in spark.read.parquet(f"{medium}/documents.parquet").collect()
    }
    sampled_words = Counter()
    max_sizes = Counter()
    targets = {}
    for row in report.collect():
        source = docs.pop(row.doc_id).source
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_words[source] += row.taken
        max_sizes[source], targets[source] = (
            max(max_sizes[source], row.size),
            row.target,
        )
    assert not docs
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_sizes[source] / 2
        for source in targets
    )


def test_handles_edge_case_rows_and_long_text(spark):
    long_text = "w\x0b" * 300_000
    rows = [
        (1, "a\xa0b"),
        (1, "a\xa0b"),
        (None, "c"),
        (2, None),
        (3, " "),
        (4, long_text),
    ]
    docs = make_documents_df(spark, rows, clashing=True).withColumn(
        "source", lit(None).cast("string")
    )
    sizes = plan_mix(docs, [1]).select("size", "n_rows")
    assert collect_sorted(sizes) == [(0, 1), (0, 1), (1, 1), (1, 2), (300_000, 1)]
    mixed = mix_sources(docs, [1], volume=2)
    assert collect_sorted(mixed.select("doc_id", "copy")) == [
        *[(None, 1), (None, 2), (1, 1), (1, 1), (1, 2), (1, 2), (4, 1), (4, 2)]
    ]
    assert_colliding_columns_preserved(mixed)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert collect_sorted(mix_sources(make_sized_documents(spark, []), [1])) == []
    with pytest.raises(ValueError, match="weight"):
        plan_mix(make_sized_documents(spark, []), [1, -1])
