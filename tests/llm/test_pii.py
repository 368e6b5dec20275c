"""Tests for rule-based PII detection and pattern bootstrapping. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.compare import collect_sorted
from tests.llm.corpora import assert_colliding_columns_preserved, make_documents_df
from tillroll.llm import queries
from tillroll.llm.pii import find_rule_based_spans, find_pii, redact_pii

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = ["18", "255.", "256", "000000", ".1", "+1", "b.c", "é٣", *"0. -(@a_"]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        luhn = "".join(
            str(int(digit) * (1 + n % 2)) for n, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(map(int, luhn)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_discovered_identifiers(spark, texts: list[str], **options) -> set[str]:
    rows = find_pii(make_documents_df(spark, enumerate(texts)), **options).collect()
    spans = [(texts[row.doc_id], span) for row in rows for span in row.spans]
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    }


@examples(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    assert find_rule_based_spans(text) == reference_spans(text)


def test_invalid_matches_are_not_rescanned_and_kinds_may_overlap():
    assert find_rule_based_spans("999.1.1.1.1, 4111 1111 1111 1112, +1 234") == []
    assert find_rule_based_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]
    assert find_rule_based_spans("é 1.2.3.4@example.org") == [
        ("email", 2, 21),
        ("ip", 2, 9),
    ]


def test_discovered_identifiers_bootstrap_further_patterns(spark):
    local_numbers = [f"0161 496 000{n}" for n in range(9)]
    texts = [f"please ring +44 20 7946 00{n:02} now" for n in range(90)]
    texts += [f"Please ring {number} now" for number in local_numbers]
    texts += [f"pager: {number}" for number in [*local_numbers, "PG-77123"]]
    texts += [f"built in {1900 + n}-01-01 today" for n in range(40)]
    texts += [f"built in 192.0.2.{n} today" for n in range(4)]
    texts += ["code a@example.org, code XY-123456"] * 50
    assert find_discovered_identifiers(
        spark, texts, min_confidence=0.7, max_passes=1
    ) == set(local_numbers)
    assert find_discovered_identifiers(spark, texts, min_confidence=0.7) == {
        *local_numbers,
        "PG-77123",
    }


def test_trusted_patterns_accept_short_numbers_and_handles_unless_they_dominate(spark):
    weak_candidates = ["4821", "77123", "@madeup", "made_up", "made.up", "madeUp"]
    texts = [f"please ring +44 20 7946 00{n:02} now" for n in range(40)]
    texts += [f"please ring {value} now" for value in [*weak_candidates, "me"]]
    texts += [f"room {value}" for n in range(20) for value in (f"192.0.2.{n}", n)]
    assert find_discovered_identifiers(spark, [*texts, "room XY-123456"]) == {
        *weak_candidates,
        "XY-123456",
    }


def test_confidence_propagates_through_long_pattern_chain(spark):
    texts = []
    for step, context_word in enumerate(["alpha", "beta", "gamma", "delta", "omega"]):
        values = [f"192.0.2.{n}" for n in range(8 if step else 30)]
        values += [
            f"ID-{link}-00{n}" for link in {max(step - 1, 0), step} for n in range(2)
        ]
        texts += [f"{context_word} {value}" for value in values]
    expected = {f"ID-{link}-00{n}" for link in range(5) for n in range(2)}
    assert find_discovered_identifiers(spark, texts, min_confidence=0.7) == expected


def test_sample_corpus_report_preserves_rule_based_spans(spark, medium):
    texts = dict(
        collect_sorted(
            spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
        )
    )
    for row in queries.personal_data_report(spark, medium).collect():
        spans = reference_spans(texts.pop(row.doc_id))
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == formatted_spans
        )
    assert not texts


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = f"{'a' * 300_000} @ {'7' * 300_000}.1.1.1 +{'1 ' * 50_000}x "
    rows = [
        (1, None),
        (2, ""),
        (None, "é 1.2.3.4@example.org."),
        (3, f"{long_text}192.0.2.1"),
    ]
    rows += [(4, "pay 4111-1111-1111-1111")] * 2 + [(4, "nothing here")]
    redacted = redact_pii(make_documents_df(spark, rows, clashing=True))
    assert collect_sorted(redacted.select("doc_id", "text")) == [
        *[(None, "é [email]."), (1, None), (2, ""), (3, f"{long_text}[ip]")],
        *[(4, "nothing here"), (4, "pay [card]"), (4, "pay [card]")],
    ]
    assert_colliding_columns_preserved(redacted)
    assert collect_sorted(redact_pii(make_documents_df(spark, []))) == []
