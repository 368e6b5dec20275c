"""Detects license texts and notices in documents, including reflowed or lightly edited copies.

The templates' winnowed fingerprints (Schleimer, Wilkerson and Aiken, 2003) form a broadcast
inverted index. A document's index hits give candidate templates and approximate start offsets.
Each candidate is then verified with a banded alignment around that diagonal. The scan is a single
pass with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.license_templates import (
    TEMPLATE_PREFIXES,
    Template,
    standard_templates,
)
from tillroll.llm.tasks import broadcast, make_text_udf
from tillroll.llm.words import ALPHANUMERIC_TABLE, HashSet, TokenizedTexts

NGRAM_SIZE = 3
WINNOW_WINDOW_SIZE = 4
# Short notices must match exactly because every word matters, especially the version.
EXACT_MATCH_THRESHOLD_WORDS = 12
MAX_BAND_WORDS = 48
MIN_FINGERPRINT_SHARE = 0.2
MAX_TEMPLATE_BYTES = 2**24
MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    score: int
    n_matched: int
    first_word: int
    stop_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column: an array of (license_id, coverage, start, end) in text order.

    ``coverage`` is the fraction of the template's words matched in order, ignoring case and ASCII
    punctuation, and must be at least ``min_coverage``. Offsets are in code points. When matches
    mostly overlap, the highest alignment score wins, with ties broken by coverage and then template
    order. Each row is scanned in full and independently, including duplicates and rows with a null
    id. Null or empty text yields an empty array. An existing ``licenses`` column is replaced, other
    columns pass through, and empty input yields empty output.

    A truncated copy that reaches ``min_coverage`` of one of the ``TEMPLATE_PREFIXES`` is also
    reported. Its ``coverage`` is still relative to the full license, so it may be lower.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_coverage
    )
    broadcast_index = broadcast(docs.sparkSession, index)
    scan_udf = make_text_udf(
        lambda texts: broadcast_index.value.scan(texts),
        "array<struct<license_id string, coverage double, start int, end int>>",
    )
    return docs.withColumn("licenses", scan_udf("text"))


class TemplateIndex:
    """Inverted index from each fingerprint to its (template, word position) postings."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        entries = [(template, template.text) for template in templates]
        entries += [
            (template, TEMPLATE_PREFIXES[template])
            for template in templates
            if template in TEMPLATE_PREFIXES
        ]
        texts = [text.encode() for _, text in entries]
        if not 0 < sum(map(len, texts)) <= MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"one scan takes templates of 1 to {MAX_TEMPLATE_BYTES} bytes in all"
            )
        self._ids = [template.license_id for template, _ in entries]
        self._n_whole = [
            len(t.text.encode().translate(ALPHANUMERIC_TABLE).split())
            for t, _ in entries
        ]
        self._words = [
            tuple(text.translate(ALPHANUMERIC_TABLE).split()) for text in texts
        ]
        if min(map(len, self._words)) < NGRAM_SIZE:
            raise ValueError(f"a template needs at least {NGRAM_SIZE} words")
        self._min_coverage = min_coverage
        position_arrays, hashes = zip(*map(_compute_fingerprints, texts))
        self._n_prints = [len(positions) for positions in position_arrays]
        self._postings = [
            (i, pos)
            for i, positions in enumerate(position_arrays)
            for pos in positions.tolist()
        ]
        self._hashes = HashSet(np.concatenate(hashes))

    def scan(self, texts: list[bytes]) -> list[list[tuple]]:
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        ngrams = words.windows(NGRAM_SIZE)
        results = [[] for _ in texts]
        align = cache(banded_alignment)
        for text_idx, hits in words.by_text(
            words.with_room(self._hashes.members(ngrams), NGRAM_SIZE)
        ):
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            matches = []
            for template_idx, origin in self._candidates(hits, ngrams):
                template_words = self._words[template_idx]
                band = self._band(template_idx)
                start = max(origin - band, text_start)
                stop = min(origin + len(template_words) + band, text_end)
                alignment = align(
                    template_words,
                    tuple(words.spelled(start, stop)),
                    origin - start,
                    band,
                )
                coverage = alignment.n_matched / self._n_whole[template_idx]
                if alignment.n_matched / len(template_words) >= (
                    self._min_coverage if band else 1
                ):
                    span = (
                        start - text_start + alignment.first_word,
                        start - text_start + alignment.stop_word,
                    )
                    matches.append((-alignment.score, -coverage, template_idx, span))
            selected = _suppress_overlaps(sorted(matches))
            spans = words.code_points(text_idx, [match[-1] for match in selected])
            results[text_idx] = [
                (self._ids[m[2]], -m[1], *span) for m, span in zip(selected, spans)
            ]
        return results

    def _band(self, template_idx: int) -> int:
        length = len(self._words[template_idx])
        return (
            0
            if length < EXACT_MATCH_THRESHOLD_WORDS
            else min(length // 4, MAX_BAND_WORDS)
        )

    def _candidates(
        self, hits: list[int], ngrams: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (template index, estimated start word) for each large enough cluster of hits."""
        origins = defaultdict(list)
        for hit_pos in hits:
            for entry in self._hashes.entries(ngrams[hit_pos]):
                template_idx, template_pos = self._postings[entry]
                origins[template_idx].append(hit_pos - template_pos)
        for template_idx, votes in origins.items():
            votes = np.sort(votes)
            min_votes = MIN_FINGERPRINT_SHARE * self._n_prints[template_idx]
            for cluster in np.split(
                votes, np.flatnonzero(np.diff(votes) > self._band(template_idx)) + 1
            ):
                if len(cluster) >= min_votes:
                    yield template_idx, int(cluster[len(cluster) // 2])


def banded_alignment(
    template: Sequence, words: Sequence, origin: int, band: int
) -> Alignment:
    """Return the best local alignment with template word n within ``band`` of word origin + n."""
    best, prev_cells = Alignment(0, 0, 0, 0), {}
    for row, template_word in enumerate(template):
        # Each cell holds (score, matched word count, start word) for the best path ending there.
        cells = {}
        for col in range(
            max(origin + row - band, 0), min(origin + row + band + 1, len(words))
        ):
            score, n_matched, start = prev_cells.get(col - 1, (0, 0, col))
            is_match = words[col] == template_word
            cell = (
                score + (MATCH if is_match else MISMATCH),
                n_matched + is_match,
                start,
            )
            for score, n_matched, start in filter(
                None, (prev_cells.get(col), cells.get(col - 1))
            ):
                cell = max(cell, (score + GAP, n_matched, start))
            if cell[0] > 0:
                cells[col] = cell
                if cell[0] > best.score:
                    best = Alignment(*cell, col + 1)
        prev_cells = cells
    return best


def _compute_fingerprints(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts([text], ALPHANUMERIC_TABLE)
    return words.fingerprints(
        NGRAM_SIZE, min(WINNOW_WINDOW_SIZE, int(words.counts[0]) - NGRAM_SIZE + 1)
    )


def _suppress_overlaps(ranked_matches: list[tuple]) -> list[tuple]:
    """Return, in text order, the matches less than half covered by higher-ranked selected ones."""
    selected, covered = [], set()
    for match in ranked_matches:
        span = range(*match[-1])
        if 2 * len(covered.intersection(span)) < len(span):
            selected.append(match)
            covered.update(span)
    return sorted(selected, key=lambda match: match[-1])
