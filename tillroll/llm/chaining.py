"""Chains exact matches between two texts and aligns the chains into approximate passage matches.

Chaining uses the sweep-line algorithm of Abouelhoda and Ohlebusch (2005), with a linear gap penalty
in both texts. Gaps and passage ends are aligned using furthest-reaching diagonals (Ukkonen, 1985),
so the cost scales with the number of edits rather than quadratically with the length.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

GAP_PENALTY = 0.04
MAX_GAP_EDITS = 8
MAX_EDITS_WITHOUT_GAIN = 5


class Anchor(NamedTuple):
    """An exact match of ``length`` words at offset ``at`` (text) and ``source_at`` (source)."""

    at: int
    source_at: int
    length: int

    @property
    def stop(self) -> int:
        return self.at + self.length

    @property
    def source_stop(self) -> int:
        return self.source_at + self.length


class Passage(NamedTuple):
    first_word: int
    stop_word: int
    source_first_word: int
    source_stop_word: int
    n_edits: int


def find_best_chains(anchors: Iterable[Anchor]) -> list[list[Anchor]]:
    """Group the anchors into colinear chains (ascending in both texts), highest score first.

    A chain's score is its matched word count minus ``GAP_PENALTY`` per word skipped in either text.
    """
    anchors = _merge_overlapping_anchors(anchors)
    scores, predecessors = compute_chain_scores(anchors)
    chains, visited = [], set()
    for index in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while index is not None and index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def compute_chain_scores(
    anchors: Sequence[Anchor],
) -> tuple[list[float], list[int | None]]:
    """Return the score of the best chain ending at each anchor, and its predecessor's index."""
    source_stops = sorted({anchor.source_stop for anchor in anchors})
    tree = _MaxFenwickTree(len(source_stops))
    scores = [0.0] * len(anchors)
    predecessors = [None] * len(anchors)
    events = [(anchor.stop, False, i) for i, anchor in enumerate(anchors)]
    events += [(anchor.at, True, i) for i, anchor in enumerate(anchors)]
    for position, is_start, i in sorted(events):
        anchor = anchors[i]
        if is_start:
            priority, best_index = tree.of_first(
                bisect_right(source_stops, anchor.source_at)
            )
            prefix_score = priority - GAP_PENALTY * (position + anchor.source_at)
            scores[i] = anchor.length + max(prefix_score, 0.0)
            predecessors[i] = best_index if prefix_score > 0 else None
        else:
            priority = scores[i] + GAP_PENALTY * (position + anchor.source_stop)
            tree.offer(bisect_right(source_stops, anchor.source_stop), (priority, i))
    return scores, predecessors


def align_chain(
    chain: Sequence[Anchor], words: Sequence, source: Sequence, max_error: float
) -> Iterator[Passage]:
    """Yield the aligned passages along a chain, each with at most ``max_error`` edits per word.

    False-positive anchors, whose words do not match, are skipped. A gap that needs too many edits
    ends the passage. Each passage is extended in both directions while the texts remain similar.
    """
    passage_anchors, edits = [], 0
    for anchor in chain:
        if (
            words[anchor.at : anchor.stop]
            != source[anchor.source_at : anchor.source_stop]
        ):
            continue
        if passage_anchors:
            previous = passage_anchors[-1]
            max_edits = min(MAX_GAP_EDITS, max_error * (anchor.stop - previous.stop))
            gaps = (
                words[previous.stop : anchor.at],
                source[previous.source_stop : anchor.source_at],
            )
            if (gap_edits := edit_distance(*gaps, max_edits)) is None:
                yield _extend_passage(passage_anchors, edits, words, source, max_error)
                passage_anchors, edits = [], 0
            else:
                edits += gap_edits
        passage_anchors.append(anchor)
    if passage_anchors:
        yield _extend_passage(passage_anchors, edits, words, source, max_error)


def edit_distance(left: Sequence, right: Sequence, limit: float) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``."""
    if abs(len(left) - len(right)) > limit:
        return None
    if left == right:
        return 0
    for edits, wavefront in enumerate(
        _iter_wavefronts(left, right, range(len(left)), range(len(right)))
    ):
        if edits > limit:
            return None
        if wavefront.get(len(right) - len(left)) == len(left):
            return edits


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries, with 1-based indices."""

    def __init__(self, size: int) -> None:
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        while index < len(self._best):
            self._best[index] = max(self._best[index], value)
            index += index & -index

    def of_first(self, index: int) -> tuple[float, int]:
        prefix_max = self._best[0]
        while index:
            prefix_max = max(prefix_max, self._best[index])
            index -= index & -index
        return prefix_max


def _merge_overlapping_anchors(anchors: Iterable[Anchor]) -> list[Anchor]:
    """Merge anchors that overlap or are adjacent on the same diagonal."""
    merged = []
    for diagonal, start, stop in sorted(
        (b - a, a, a + length) for a, b, length in anchors
    ):
        if merged and merged[-1][0] == diagonal and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], stop)
        else:
            merged.append([diagonal, start, stop])
    return [
        Anchor(start, start + diagonal, stop - start)
        for diagonal, start, stop in merged
    ]


def _extend_passage(
    anchors: list[Anchor],
    edits: int,
    words: Sequence,
    source: Sequence,
    max_error: float,
) -> Passage:
    head, tail = anchors[0], anchors[-1]
    before = range(head.at - 1, -1, -1), range(head.source_at - 1, -1, -1)
    after = range(tail.stop, len(words)), range(tail.source_stop, len(source))
    n_before, n_source_before, edits_before = _find_best_extension(
        words, source, *before, max_error
    )
    n_after, n_source_after, edits_after = _find_best_extension(
        words, source, *after, max_error
    )
    return Passage(
        head.at - n_before,
        tail.stop + n_after,
        head.source_at - n_source_before,
        tail.source_stop + n_source_after,
        edits_before + edits + edits_after,
    )


def _find_best_extension(
    left: Sequence,
    right: Sequence,
    left_indices: range,
    right_indices: range,
    max_error: float,
) -> tuple[int, int, int]:
    """Return (left length, right length, edits) of the best extension with a positive score."""
    best_score, best = 0.0, (0, 0, 0)
    for edits, wavefront in enumerate(
        _iter_wavefronts(left, right, left_indices, right_indices)
    ):
        for diagonal, offset in wavefront.items():
            if (
                score := max_error * min(offset, offset + diagonal) - edits
            ) > best_score:
                best_score = score
                best = (offset, offset + diagonal, edits)
        if edits - best[2] >= MAX_EDITS_WITHOUT_GAIN:
            return best
        if not edits:
            lookahead = slice(
                wavefront[0],
                wavefront[0] + math.ceil(MAX_EDITS_WITHOUT_GAIN * (1 + 1 / max_error)),
            )
            left_words = _slice_words(left, left_indices[lookahead])
            right_words = _slice_words(right, right_indices[lookahead])
            if not (
                _may_pay(left_words, right_words, max_error)
                and _may_pay(right_words, left_words, max_error)
            ):
                return best


def _slice_words(words: Sequence, indices: range) -> Sequence:
    stop = indices.stop if indices.stop >= 0 else None
    return words[indices.start : stop : indices.step] if indices else ()


def _may_pay(words: Sequence, other_words: Sequence, max_error: float) -> bool:
    """Check whether extending past the first edit could improve the score.

    Uses a lower bound on the edits: one per word missing from ``other_words``, and at least one.
    """
    other_words, n_missing = set(other_words), 0
    for n_scanned, word in enumerate(words, 1):
        if word not in other_words:
            n_missing += 1
            if n_missing > MAX_EDITS_WITHOUT_GAIN:
                return False
        if max_error * n_scanned > (n_missing or 1) - 1e-9:
            return True
    return False


def _iter_wavefronts(
    left: Sequence, right: Sequence, left_indices: range, right_indices: range
) -> Iterator[dict[int, int]]:
    """Yield the wavefronts for 0, 1, ... edits.

    Each maps a diagonal (right offset minus left offset) to the furthest left offset reached.
    """
    n_left = len(left_indices)
    n_right = len(right_indices)
    wavefront = {0: 0}
    while True:
        for diagonal, offset in wavefront.items():
            end = min(n_left, n_right - diagonal)
            while (
                offset < end
                and left[left_indices[offset]]
                == right[right_indices[offset + diagonal]]
            ):
                offset += 1
            wavefront[diagonal] = min(offset, end)
        yield wavefront
        diagonals = range(
            max(min(wavefront) - 1, -n_left), min(max(wavefront) + 1, n_right) + 1
        )
        wavefront = {
            k: max(
                wavefront.get(k, -1) + 1,
                wavefront.get(k + 1, -1) + 1,
                wavefront.get(k - 1, 0),
            )
            for k in diagonals
        }
