"""Tests for text normalization, lexicon matching and training. Toxic terms and their obfuscations are synthetic."""

import math

import pytest
from pyspark.sql.functions import avg, expr

from tests.compare import collect_sorted
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    mutate_words,
    random_words,
    text_of,
)
from tillroll.llm import queries
from tillroll.llm.lexicon import Lexicon, LexiconMatcher
from tillroll.llm.toxicity import filter_toxic_docs, fit_lexicon

LEXICON = Lexicon(
    {"idiot*": 100, "loser": 100, "scum": 100, "trash": 50, "ass": 9, "shut up": 20}
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("What an IDIOT!!", ["idiot*"]),
        ("1d10tic", ["idiot*"]),
        ("l0s3r, 1oser", ["loser"]),
        ("$cum tr@sh$$$", ["scum", "trash"]),
        ("іdіοt", ["idiot*"]),
        ("ＳＣＵＭ «𝐭𝐫𝐚𝐬𝐡»", ["scum", "trash"]),
        ("lo\u200bs\xader", ["loser"]),
        ("shut,\n up", ["shut up"]),
        ("a closer class, 455 of them", []),
        ("the trash can, trash bags and pond scum", []),
        ("trash trash can", ["trash"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_contexts(text, terms):
    assert LexiconMatcher(LEXICON).score(text)[1] == terms


def test_score_increases_with_weight_and_decreases_with_length():
    matcher = LexiconMatcher(LEXICON)
    assert matcher.score("trash trash" + " word" * 48)[0] == pytest.approx(
        1 - math.exp(-1)
    )
    assert matcher.score("loser" + " word" * 949)[0] == pytest.approx(
        1 - math.exp(-0.1)
    )


def test_fit_lexicon_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    toxic_terms = ["grumbak", "snerd", "vorpling"]
    texts = [
        random_words(n, 80, 3000) + [toxic_terms[n % 3]] * 2 * (n % 10 == 0)
        for n in range(600)
    ]
    texts += [
        mutate_words(random_words(1000, 80), n, 1) + ["snerd"] * 2 for n in range(12)
    ]
    label_rows = [(n, int(words[-1] in toxic_terms)) for n, words in enumerate(texts)]
    label_rows += [(1, None), (None, 1), (-5, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    matcher = LexiconMatcher(
        fit_lexicon(make_documents_df(spark, enumerate(map(text_of, texts))), labels)
    )
    assert all(
        matcher.score(text_of(random_words(7000, 80), [word] * 2))[0] > 0.5
        for word in toxic_terms
    )
    assert all(
        matcher.score(text_of(random_words(n, 80, 3000)))[0] < 0.5
        for n in range(2000, 2100)
    )
    assert matcher.score(text_of(random_words(1000, 80)))[0] < 0.5


def test_report_is_accurate_on_held_out_labels(spark, large):
    labels = spark.read.parquet(f"{large}/labels.parquet")
    held_out = (
        queries.toxicity_report(spark, large).filter("held_out").join(labels, "doc_id")
    )
    rejection_rates = dict(
        collect_sorted(held_out.groupBy("toxic").agg(avg("predicted")))
    )
    assert rejection_rates[1] >= 0.9 and rejection_rates[0] <= 0.005


def test_held_out_labels_do_not_leak_into_scores(spark, small, tmp_path):
    spark.read.parquet(f"{small}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = spark.read.parquet(f"{small}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    reports = [
        collect_sorted(queries.toxicity_report(spark, folder))
        for folder in (small, str(tmp_path))
    ]
    assert reports[0] == reports[1]


def test_handles_edge_case_rows_and_long_text(spark):
    long_text = text_of(random_words(1, 100_000), ["scum"] * 1000)
    rows = [(1, None), (2, ""), (3, "fine"), (3, "fine"), (3, "scum"), (None, "scum")]
    rows += [(4, long_text)]
    filtered_df = filter_toxic_docs(
        make_documents_df(spark, rows, clashing=True), LEXICON
    )
    assert collect_sorted(filtered_df.select("doc_id", "text")) == [
        (1, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
    ]
    assert_colliding_columns_preserved(filtered_df)


def test_lexicon_fit_on_empty_data_rejects_nothing(spark):
    empty_df = make_documents_df(spark, [])
    lexicon = fit_lexicon(empty_df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert collect_sorted(filter_toxic_docs(empty_df, lexicon)) == []
    assert collect_sorted(
        filter_toxic_docs(make_documents_df(spark, [(1, "scum")]), lexicon)
    ) == [(1, "scum")]
