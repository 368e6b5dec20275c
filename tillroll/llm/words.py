"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby

import numpy as np

from tillroll.llm.tasks import decode

SPACE_BYTE = ord(" ")

# Byte translation tables that lowercase A-Z and map every separator to a space.
NON_SPACE_TABLE = bytes(
    SPACE_BYTE if bytes([b]).isspace() else b for b in range(256)
).lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else SPACE_BYTE for b in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of UTF-8 texts split into words, indexed consecutively across the batch.

    Text ``n`` covers word positions ``bounds[n]`` (inclusive) to ``bounds[n + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != SPACE_BYTE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        lengths = self._ends - self._starts
        hashes = _mix_hashes(self._eight_bytes(self._starts, lengths)) + lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = 8 + 8 * concat_ranges(n_extra_chunks)
        extra_chunks = self._eight_bytes(
            self._starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            hashes,
            word_idx,
            _mix_hashes(_mix_hashes(extra_chunks) + offsets.view(np.uint64)),
        )
        return _mix_hashes(hashes)

    def windows(self, ngram_size: int) -> np.ndarray:
        """Return the hash of every word n-gram, including those that cross a text boundary."""
        prefix_sums, inverse_powers = self._running_hash
        window_sums = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        return window_sums * inverse_powers[: len(window_sums)]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def with_room(self, positions: np.ndarray, ngram_size: int) -> np.ndarray:
        """Keep the word positions at which an n-gram fits without crossing a text boundary."""
        return positions[
            positions + ngram_size <= self.bounds[self.text_of(positions) + 1]
        ]

    def by_text(self, positions: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """Group sorted word positions by text index."""
        pairs = zip(self.text_of(positions).tolist(), positions.tolist())
        for text_idx, group in groupby(pairs, key=lambda pair: pair[0]):
            yield text_idx, [position for _, position in group]

    def fingerprints(
        self, ngram_size: int, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Winnow the n-grams, keeping the lowest hashes of every ``window_size`` consecutive ones.

        Returns their start positions and hashes. Two texts that share
        ``ngram_size + window_size - 1`` consecutive words also share a fingerprint. In repetitive
        text, one of the identical n-grams per block of ``window_size`` is enough to guarantee this.
        """
        hashes = self.windows(ngram_size)
        if len(hashes) < window_size:
            return np.empty(0, np.int64), hashes[:0]
        minima = _sliding_reduce(
            np.minimum, ranks := (hashes >> 32).astype(np.uint32) | 1, window_size
        )
        cross_boundary = (
            self.bounds[1:, None] - np.arange(1, ngram_size + window_size - 1)
        ).ravel()
        minima[
            cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(minima))]
        ] = 0
        max_of_minima = _sliding_reduce(
            np.maximum, np.pad(minima, window_size - 1), window_size
        )
        selected = np.flatnonzero(ranks == max_of_minima)
        block_starts = (
            selected - (selected - self.bounds[self.text_of(selected)]) % window_size
        )
        is_duplicate = (np.diff(block_starts) == 0) & (np.diff(hashes[selected]) == 0)
        selected = np.delete(selected, np.flatnonzero(is_duplicate) + 1)
        return selected, hashes[selected]

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the normalized words from ``start`` (inclusive) to ``stop`` (exclusive)."""
        return self._data[self._starts[start] : self._ends[stop - 1]].split()

    def code_points(
        self, text_idx: int, spans: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int]]:
        """Convert word spans to code point spans, both relative to the start of the text."""
        first_word = self.bounds[text_idx]
        byte_spans = [
            (self._starts[first_word + a], self._ends[first_word + b - 1])
            for a, b in spans
        ]
        char_offsets = {}
        n_chars = 0
        prev_offset = self._text_starts[text_idx]
        for offset in sorted({offset for span in byte_spans for offset in span}):
            n_chars += len(decode(self._data[prev_offset:offset]))
            char_offsets[offset], prev_offset = n_chars, offset
        return [(char_offsets[start], char_offsets[end]) for start, end in byte_spans]

    @cached_property
    def _running_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hash prefix sums, and the inverse powers that make them position-independent."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.hashes), base, np.uint64))
            for base in (_BASE, _BASE_INVERSE)
        )
        return np.pad(np.cumsum(self.hashes * powers), (1, 0)), inverse_powers

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class HashSet:
    """Sorted 64-bit hashes with a sparse prefilter that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        n_bits = max(16, (16 * len(hashes)).bit_length())
        self._shift = 64 - n_bits
        self._table = np.zeros(2**n_bits, bool)
        self._table[hashes >> self._shift] = True

    def members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the elements of ``hashes`` that are in the set."""
        candidates = np.flatnonzero(self._table[(hashes >> self._shift).view(np.int64)])
        sorted_idx = np.searchsorted(self._sorted, hashes[candidates]).clip(
            max=len(self._sorted) - 1
        )
        return candidates[self._sorted[sorted_idx] == hashes[candidates]]

    def entries(self, value: np.uint64) -> np.ndarray:
        """Return the indices of ``value`` in the array that the set was built from."""
        start, stop = (
            self._sorted.searchsorted(value, side) for side in ("left", "right")
        )
        return self._order[start:stop]


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def _sliding_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Apply ``reducer`` over each sliding window, doubling the covered width at each step."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values
