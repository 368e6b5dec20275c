"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised word n-grams are hashed into a set and broadcast, so the documents are
never shuffled. Every document n-gram is looked up in the set, and each hit is verified word by
word to rule out hash collisions. A benchmark too large for a single broadcast is split into
size-bounded shards, and the corpus is scanned once per shard.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tillroll.functions.columns import evaluate_once
from tillroll.llm.documents import transform_documents, replace_spans
from tillroll.llm.tasks import broadcast, make_text_udf
from tillroll.llm.words import (
    ALPHANUMERIC_TABLE,
    HashSet,
    TokenizedTexts,
    concat_ranges,
    merge_spans,
)
from tillroll.operators.ordering import add_cumulative_weight
from tillroll.sources.scratch import stage

# An index uses about 15 times as much memory as its shard's text.
SHARD_BYTES = 2**23
FINDINGS_SCHEMA = """struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,
    spans: array<struct<start: int, end: int, first_word: int, stop_word: int>>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. An n-gram is
    ``window`` consecutive words of an item, or the whole item if it is shorter; an item without
    words has no n-grams. Adds these columns:

    - ``n_words``: the number of words in the document.
    - ``n_hit``: the number of words covered by a matching n-gram.
    - ``item_ids``: the ids of the matching items, as sorted strings.
    - ``spans``: the matched ranges, in code points.
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.

    Each row is scanned in full and independently, including duplicates and rows with a null id.
    A null or empty text has no words and is never contaminated, and an empty benchmark matches
    nothing. Duplicate items count once. An item with a null id still matches but is omitted from
    ``item_ids``. Existing columns with the names above are replaced; all others pass through.
    """

    def annotate(df: DataFrame) -> DataFrame:
        df = df.withColumn("found", lit(None).cast(FINDINGS_SCHEMA))
        for shard_number, index in enumerate(
            _build_index_shards(benchmark, window, shard_bytes)
        ):
            df = stage(df) if shard_number else df
            df = df.withColumn("found", evaluate_once(_merge_hits(df, index)))
        meets_threshold = 100 * col("n_hit") >= min_percent * col("n_words")
        return df.select("*", "found.*").withColumn(
            "contaminated", meets_threshold & (col("n_hit") > 0)
        )

    return transform_documents(
        docs, annotate, adds=("n_words", "n_hit", "item_ids", "spans", "contaminated")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated."""
    return transform_documents(
        docs,
        lambda df: find_contamination(df, benchmark, window, min_percent).filter(
            "NOT contaminated"
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each text, keeping all rows."""
    return transform_documents(
        docs,
        lambda df: find_contamination(df, benchmark, window).withColumn(
            "text", replace_spans("spans", "")
        ),
    )


class WindowIndex:
    """A hash index over the word n-grams of a set of benchmark items."""

    def __init__(
        self, item_ids: list[str | None], texts: list[bytes], window: int
    ) -> None:
        # Keep one copy to verify hits. Hash a temporary copy so the large hash arrays are freed.
        self._words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        temp_words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        self._item_ids = item_ids
        self._item_widths = np.minimum(temp_words.counts, window)
        n_windows = np.where(
            temp_words.counts > 0, temp_words.counts - self._item_widths + 1, 0
        )
        self._firsts = np.repeat(temp_words.bounds[:-1], n_windows) + concat_ranges(
            n_windows
        )
        widths = np.repeat(self._item_widths, n_windows)
        self._widths = np.unique(widths).tolist()
        hashes = np.empty(len(widths), np.uint64)
        for width in self._widths:
            hashes[widths == width] = temp_words.windows(width)[
                self._firsts[widths == width]
            ]
        self._hashes = HashSet(hashes)

    def hits(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, tuple[int, int], frozenset]]:
        """Yield (text index, word span, item ids) for every verified n-gram match."""
        lookup_item_ids = cache(self._items_with)
        for width in self._widths:
            hashes = words.windows(width)
            for text_index, offsets in words.by_text(
                words.with_room(self._hashes.members(hashes), width)
            ):
                for offset in offsets:
                    if matched_ids := lookup_item_ids(
                        hashes[offset], *words.spelled(offset, offset + width)
                    ):
                        start = offset - int(words.bounds[text_index])
                        yield text_index, (start, start + width), matched_ids

    def _items_with(self, window_hash: np.uint64, *ngram: bytes) -> frozenset:
        offsets = self._firsts[self._hashes.entries(window_hash)]
        return frozenset(
            self._item_ids[item_index]
            for item_index, offset in zip(self._words.text_of(offsets), offsets)
            if self._words.spelled(offset, offset + self._item_widths[item_index])
            == list(ngram)
        )


def _build_index_shards(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[WindowIndex]:
    """Yield one or more indexes, each covering at most ``shard_bytes`` of text plus one item."""
    items = benchmark.selectExpr("string(item_id)", "binary(text)").toDF(
        "item_id", "text"
    )
    items = items.filter("text IS NOT NULL")
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    items, total_bytes = add_cumulative_weight(
        items.withColumn("size", item_bytes), "size", "item_id", "text"
    )
    for start in range(0, max(total_bytes, 1), shard_bytes):
        shard = items.filter(
            col("weight_before").between(start, start + shard_bytes - 1)
        )
        columns = shard.select("item_id", "text").toArrow().to_pydict()
        yield WindowIndex(columns["item_id"], columns["text"], window)


def _merge_hits(df: DataFrame, index: WindowIndex) -> Column:
    """Return a column that merges the hits from ``index`` into the findings in ``found``."""
    broadcast_index = broadcast(df.sparkSession, index)

    def scan_batch(
        texts: list[bytes], prior_findings: list[dict | None]
    ) -> Iterator[tuple]:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        prior_findings = [
            finding or {"spans": [], "item_ids": []} for finding in prior_findings
        ]
        spans = [
            [(s["first_word"], s["stop_word"]) for s in finding["spans"]]
            for finding in prior_findings
        ]
        item_ids = [set(finding["item_ids"]) for finding in prior_findings]
        for text_index, span, matched_ids in broadcast_index.value.hits(words):
            spans[text_index].append(span)
            item_ids[text_index] |= matched_ids
        for text_index, n_words in enumerate(words.counts.tolist()):
            merged = merge_spans(spans[text_index])
            span_records = [
                char_span + span
                for char_span, span in zip(
                    words.code_points(text_index, merged), merged
                )
            ]
            n_hit = sum(stop - start for start, stop in merged)
            yield n_words, n_hit, sorted(item_ids[text_index] - {None}), span_records

    return make_text_udf(scan_batch, FINDINGS_SCHEMA)("text", "found")
