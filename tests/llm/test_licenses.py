"""Tests that license texts and notices are detected with the correct coverage and spans."""

import random

import pytest

from tests.compare import collect_sorted
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_documents_df,
    mutate_words,
    random_words,
    text_of,
)
from tillroll.llm import queries
from tillroll.llm.license_templates import Template, standard_templates
from tillroll.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    TemplateIndex,
    banded_alignment,
    scan_licenses,
)

LICENSE_TEXTS = dict(reversed(standard_templates()))
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies"""
ISC = f"""{ISC_GRANT}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE"""


def scan(*texts: str) -> list[list[tuple]]:
    """Return the matches in each text as (license, coverage, matched substring) tuples."""
    results = TemplateIndex(standard_templates(), 0.8).scan(
        [text.encode() for text in texts]
    )
    return [
        [(*match[:2], t[match[2] : match[3]]) for match in matches]
        for t, matches in zip(texts, results)
    ]


def test_each_template_matches_only_itself():
    templates = standard_templates()
    results = scan(
        *(f"Ünïcode première.\n{template.text}\nfin" for template in templates)
    )
    assert [[match[:2] for match in matches] for matches in results] == [
        [(t[0], 1.0)] for t in templates
    ]


def test_edited_and_reflowed_license_matches_with_partial_coverage():
    words = LICENSE_TEXTS["MIT"].replace("/", " ").split()
    edited_words = (
        words[:10] + ["kindly"] * 4 + mutate_words(words[10:60], 1, 5) + words[63:]
    )
    body = "\n * ".join(edited_words).upper()
    ((match,),) = scan(
        f"{text_of(random_words(1, 50))} é {body} {text_of(random_words(2, 50))}"
    )
    assert match == ("MIT", pytest.approx(1 - 8 / len(words)), body.removesuffix("."))


def test_full_license_span_extends_to_last_word():
    assert scan(f"Terms: {ISC}. Thank you") == [[("ISC", 1.0, ISC)]]
    endings = dict.fromkeys(
        ["BSD-2-Clause", "BSD-3-Clause"], "POSSIBILITY OF SUCH DAMAGE"
    )
    endings |= {"MIT": "OTHER DEALINGS IN THE SOFTWARE", "Unlicense": "unlicense.org"}
    for name, ending in endings.items():
        ((match,),) = scan(f"Terms: {LICENSE_TEXTS[name]} Thank you")
        assert match[:2] == (name, 1.0) and match[2].endswith(ending)


def test_grant_clause_alone_reports_coverage_relative_to_full_license():
    n_grant, n_total = (
        len(text.replace("/", " ").split()) for text in (ISC_GRANT, ISC)
    )
    assert scan(ISC_GRANT) == [[("ISC", n_grant / n_total, ISC_GRANT)]]


def test_fragments_and_other_versions_do_not_match():
    fragment = text_of(LICENSE_TEXTS["MIT"].split()[:40])
    assert (
        scan(fragment, "the Apache License, Version 9.0", "all rights", "reserved")
        == [[]] * 4
    )


def test_multiple_notices_are_returned_in_text_order():
    (matches,) = scan(
        "CC BY-NC 4.0; all rights reserved; code: the MIT license. All rights reserved"
    )
    expected = [
        "CC BY-NC 4.0",
        "all rights reserved",
        "the MIT license",
        "All rights reserved",
    ]
    assert [match[2] for match in matches] == expected


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(0)
    for _ in range(200):
        left, right = (rng.choices("abc", k=rng.randrange(1, 12)) for _ in range(2))
        scores = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                diagonal = scores[i][j] + (MATCH if a == b else MISMATCH)
                scores[i + 1][j + 1] = max(
                    0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
                )
        assert banded_alignment(left, right, 0, 12).score == max(map(max, scores))


def test_handles_edge_case_rows_and_very_long_text(spark):
    long_text = text_of(random_words(1, 150_000), ["our", "own", "terms"])
    rows = [
        (1, None),
        (2, ""),
        (None, "Our own terms"),
        (None, "Our own terms"),
        (3, long_text),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, rows, clashing=True), [Template("X", "our own terms")]
    )
    assert collect_sorted(result_df.select("doc_id", "licenses")) == [
        *[(None, [("X", 1.0, 0, 13)])] * 2,
        *[(1, []), (2, []), (3, [("X", 1.0, len(long_text) - 13, len(long_text))])],
    ]
    assert_colliding_columns_preserved(result_df)
    assert collect_sorted(scan_licenses(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(result_df, [Template("X", "too short")])


def test_report_finds_sample_documents_that_mention_a_license(spark, medium):
    docs_df = spark.read.parquet(f"{medium}/documents.parquet")
    expected = collect_sorted(
        docs_df.filter("text RLIKE '(?i)license|rights reserved'").select("doc_id")
    )
    matched_df = (
        queries.license_report(spark, medium).filter("n_matches > 0").select("doc_id")
    )
    assert collect_sorted(matched_df) == expected != []
