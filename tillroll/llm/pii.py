"""Detect personally identifiable information (PII) with rules and learned context patterns.

Addresses and numbers that pass strict validation are the seeds. The words around each seed and
each other identifier-like token form lexical patterns, such as "call _" or "account no _". Patterns
and the distinct values they occur with form a bipartite graph that is scored iteratively, as in
Snowball (Agichtein and Gravano, 2000): a pattern is trusted if most of its values are likely PII,
and a value takes the confidence of its best trusted pattern. Trusted patterns can therefore detect
identifier formats that no rule covers. Texts are read once and never shuffled, and the graph stays
in DataFrames.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import count, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from tillroll.llm.documents import (
    DOCUMENT_KEY,
    transform_documents,
    join_findings,
    replace_spans,
    with_text_key,
)
from tillroll.llm.tasks import decode, make_text_udf
from tillroll.llm.words import merge_spans
from tillroll.sources.scratch import stage

DISCOVERED_KIND = "identifier"
MIN_IDENTIFIER_CHARS = 6
MIN_KNOWN_VALUES = 3
CONTEXT_CHARS = 48

# A match only counts if its capture group matched. The optional suffixes let the regex consume
# a non-matching run in one step instead of retrying at every position.
_PII_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
PII_KINDS = (*_PII_PATTERNS, DISCOVERED_KIND)

_BYTES_EXCEPT_DIGITS_AND_AT = bytes(set(range(256)) - set(b"0123456789@"))
_IDENTIFIER_PATTERN = re.compile(
    r"(?<![\w-])[A-Za-z_-]*+[0-9][\w-]*+(?:[ ./][0-9][\w-]*+)*+"
)
_HANDLE_PATTERN = re.compile(
    r"""(?<![\w@])(?:
        [@_]++[^\W_]++(?:[._-]++[^\W_]++)*+
        | [^\W_]++(?:(?:_++|\.)[^\W_]++)++
        | [A-Z]?+[a-z]++[A-Z]\w*+
    )""",
    re.VERBOSE,
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_SCAN_SCHEMA = """struct<base array<struct<kind string, start int, end int>>,
    mentions array<struct<start int, end int, value bigint, seed boolean,
        patterns array<string>, loose boolean>>>"""


def find_pii(
    docs: DataFrame, min_confidence: float = 0.75, max_passes: int | None = None
) -> DataFrame:
    """Return doc_id, text_key and the PII ``spans`` for each row.

    Spans are (kind, start, end) with code point offsets, sorted by start and then by kind in
    ``PII_KINDS`` order. Spans from ``find_rule_based_spans`` are always included. A token with a
    digit, or a handle such as @name, a_name, a.name or aName, is added as an ``identifier`` if it
    overlaps no rule-based span and occurs in a pattern with at least ``min_confidence``. Scoring
    repeats until a pass adds no trusted patterns, or until ``max_passes`` if given.

    Short tokens and handles are often ordinary text, so the graph is scored both with and without
    these ``loose`` mentions. They only match patterns that are trusted with them included, and
    cannot cause a longer token to lose its trusted pattern.

    Null or empty texts have no spans, and long texts are scanned in full. The graph counts distinct
    values, so duplicate rows and texts do not increase confidence. IDs do not affect detection and
    may be null or duplicated. Other columns are not read. Empty input returns an empty result.
    """
    scan_result = make_text_udf(lambda texts: map(_scan_text, texts), _SCAN_SCHEMA)(
        "text"
    ).alias("found")
    scanned = stage(
        with_text_key(docs)
        .select(*DOCUMENT_KEY, scan_result)
        .select(*DOCUMENT_KEY, "found.*")
    )
    mentions = scanned.select(*DOCUMENT_KEY, inline("mentions"))
    mentions = (
        mentions.withColumn("pattern", explode("patterns"))
        .withColumn("with_loose", explode(array_distinct(array("loose", lit(True)))))
        .withColumns(
            {name: struct("with_loose", name) for name in ("pattern", "value")}
        )
    )

    trusted = learn_trusted_patterns(mentions, min_confidence, max_passes)
    span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    discovered = (
        mentions.filter("NOT seed")
        .join(trusted, "pattern", "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(span).alias("discovered"))
    )
    # Only rule-based spans can share a start offset, and the stable sort preserves their order.
    spans = array_sort(
        concat("base", "discovered"), lambda a, b: a["start"] - b["start"]
    )
    return join_findings(scanned, discovered).select(
        *DOCUMENT_KEY, coalesce(spans, "base").alias("spans")
    )


def redact_pii(
    docs: DataFrame, replacement: str = "[{kind}]", min_confidence: float = 0.75
) -> DataFrame:
    """Return all rows of ``docs`` with the spans detected by ``find_pii`` replaced."""

    def redact(df: DataFrame) -> DataFrame:
        findings = find_pii(df, min_confidence).filter(size("spans") > 0).distinct()
        return join_findings(df, findings).withColumn(
            "text", replace_spans("spans", replacement)
        )

    return transform_documents(docs, redact)


def learn_trusted_patterns(
    mentions: DataFrame, min_confidence: float, max_passes: int | None = None
) -> DataFrame:
    """Return (pattern, confidence) for trusted patterns in ``mentions`` (pattern, value, seed).

    Confidence is the mean belief score of a pattern's values, smoothed with one extra zero score.
    """
    edges = stage(mentions.select("pattern", "value").distinct())
    seeds = mentions.filter("seed").select("value", lit(1.0).alias("confidence"))
    trusted = edges.select("pattern", lit(0.0).alias("confidence")).limit(0)
    n_trusted = 0
    for _ in islice(count(), max_passes):
        propagated = edges.join(trusted, "pattern").select("value", "confidence")
        beliefs = (
            seeds.union(propagated)
            .groupBy("value")
            .agg(F.max("confidence").alias("belief"))
        )
        confidence = F.sum("belief") / (F.count("*") + 1)
        trusted = stage(
            edges.join(stage(beliefs), "value", "left")
            .groupBy("pattern")
            .agg(
                when(F.count("belief") >= MIN_KNOWN_VALUES, confidence).alias(
                    "confidence"
                )
            )
            .filter(col("confidence") >= min_confidence)
        )
        n_previous, n_trusted = n_trusted, trusted.count()
        if n_trusted == n_previous:
            break
    return trusted


def find_rule_based_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for email addresses, IPv4 addresses, and card and phone numbers.

    Matches of the same kind are leftmost and non-overlapping. IPv4 octets must be at most 255, card
    numbers need 12 to 19 digits and a valid Luhn checksum, and phone numbers need a plus sign and
    9 to 15 digits. A match that fails validation is dropped, and its substrings are not retried.
    """
    spans = [
        (kind, *match.span())
        for kind, regex in _PII_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in regex.finditer(text)
        if match[1] and _is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_valid_match(kind: str, matched_text: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in matched_text.split(".")]
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    digits = [int(character) for character in matched_text if character.isdigit()]
    if kind == "card":
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _scan_text(data: bytes) -> tuple[list, list]:
    text = decode(data)
    rule_spans, id_spans = [], []
    if data.translate(None, _BYTES_EXCEPT_DIGITS_AND_AT):
        rule_spans = find_rule_based_spans(text)
        id_spans = list(
            _non_overlapping_matches(
                _IDENTIFIER_PATTERN, text, [span[1:] for span in rule_spans]
            )
        )
    handle_spans = _non_overlapping_matches(
        _HANDLE_PATTERN, text, [span[1:] for span in rule_spans] + id_spans
    )
    candidates = [(start, end, True, False) for _, start, end in rule_spans]
    candidates += [
        (start, end, False, end - start < MIN_IDENTIFIER_CHARS)
        for start, end in id_spans
    ]
    candidates += [(start, end, False, True) for start, end in handle_spans]
    return rule_spans, [
        (*_build_mention(text, start, end, is_seed), is_loose)
        for start, end, is_seed, is_loose in candidates
    ]


def _non_overlapping_matches(
    regex: re.Pattern, text: str, excluded_spans: list[tuple]
) -> Iterator[tuple[int, int]]:
    merged_spans = merge_spans(excluded_spans)
    for start, end in map(re.Match.span, regex.finditer(text)):
        index = bisect_left(merged_spans, (end,))
        if not index or merged_spans[index - 1][1] <= start:
            yield start, end


def _build_mention(text: str, start: int, end: int, is_seed: bool) -> tuple:
    """Build a mention with its context patterns, hashing the value to keep PII out of the graph."""
    left = _WORD_PATTERN.findall(text[max(start - CONTEXT_CHARS, 0) : start].lower())[
        -2:
    ]
    right = _WORD_PATTERN.findall(text[end : end + CONTEXT_CHARS].lower())[:2]
    context_sizes = [(1, 0), (2, 0), (1, 1), (0, 2)]
    patterns = [
        " ".join([*left[len(left) - n_left :], "_", *right[:n_right]])
        for n_left, n_right in context_sizes
        if n_left <= len(left) and n_right <= len(right)
    ]
    return (
        start,
        end,
        xxhash.xxh3_64_intdigest(text[start:end].lower()) >> 1,
        is_seed,
        patterns,
    )
