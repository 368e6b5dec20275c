"""Frequency-ordered shingle sets and adaptive prefix filtering for Jaccard similarity joins.

If two sets overlap enough, their first ``m`` common shingles fall within prefixes ``m - 1`` longer
than the minimum safe length. A longer prefix produces more postings but fewer candidates, so ``m``
is chosen per document (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
"""

from dataclasses import dataclass
from typing import Iterator, Tuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillroll.llm.tasks import iter_text_slices
from tillroll.llm.words import NON_SPACE_TABLE, TokenizedTexts

MAX_MATCHES = 6
# Shuffling one posting costs about as much as verifying this many shingles.
SHINGLES_PER_POSTING = 32
COUNTER_STRIPES = 64
LEVELS_PER_DOUBLING = 10


@dataclass(frozen=True)
class JaccardRule:
    """Match texts whose ``width``-word shingle sets have at least ``percent``% Jaccard similarity."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def shingles(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's shingle hashes, including duplicates. A short text is one shingle."""
        words = TokenizedTexts(texts, NON_SPACE_TABLE)
        widths = words.counts.clip(1, self.width).tolist()
        windows = {width: words.windows(width) for width in set(widths)}
        spans = zip(widths, words.bounds.tolist(), words.bounds[1:].tolist())
        return [
            windows[width][start : stop - width + 1] for width, start, stop in spans
        ]

    def suffices(self, overlap: Column | np.ndarray, total_size: Column | np.ndarray):
        """Check if ``overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
        return (100 + self.percent) * overlap >= self.percent * total_size

    def spare(self, size: int) -> int:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return size * (100 - self.percent) // 100


class ShingleOrder:
    """Rank shingles by corpus frequency, estimated from a table of hashed counters.

    The ordering does not affect the join result. Hash collisions only produce more candidates.
    """

    def __init__(self, rule: JaccardRule, levels: np.ndarray) -> None:
        self.rule, self._levels = rule, levels
        counts = 2 ** (np.arange(256) / LEVELS_PER_DOUBLING)
        noise_floor = counts[int(np.median(levels))]
        self._list_lengths = 1 + (counts - noise_floor).clip(min=0)

    @classmethod
    def count(
        cls, docs: DataFrame, rule: JaccardRule, n_counters: int
    ) -> "ShingleOrder":
        """Build the ordering by counting shingles per partition, then merging counts by stripe."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counters = np.zeros(n_counters, np.float32)
            for texts in (batch["text"] for batch in batches):
                for row_slice in iter_text_slices(texts):
                    hashes = np.concatenate(rule.shingles(texts[row_slice].to_pylist()))
                    np.add.at(
                        counters, (hashes % n_counters).view(np.int64), np.float32(1)
                    )
            for stripe_id, stripe in enumerate(
                np.array_split(counters, COUNTER_STRIPES)
            ):
                if stripe.any():
                    yield _serialize_stripe(stripe_id, stripe)

        def merge_counts(
            key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            compressed = (part.as_py() for batch in batches for part in batch["packed"])
            partial_counts = (
                np.frombuffer(zstandard.decompress(part), np.float32)
                for part in compressed
            )
            yield _serialize_stripe(
                key[0].as_py(), quantize_frequencies(sum(partial_counts))
            )

        schema = "stripe long, packed binary"
        texts = docs.select(col("text").cast("binary")).dropna()
        totals = (
            texts.mapInArrow(count_partition, schema)
            .groupBy("stripe")
            .applyInArrow(merge_counts, schema)
        )
        levels = np.zeros(n_counters, np.uint8)
        stripes = np.array_split(levels, COUNTER_STRIPES)
        for stripe_id, compressed in totals.collect():
            stripes[stripe_id][:] = np.frombuffer(
                zstandard.decompress(compressed), np.uint8
            )
        return cls(rule, levels)

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as tokens in ascending order, rarest first."""
        for hashes in self.rule.shingles(texts):
            levels = self._levels[(hashes % len(self._levels)).view(np.int64)]
            tokens = np.sort(levels.astype(np.uint64) << 56 | hashes >> 8)
            yield np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])

    def matches(self, tokens: np.ndarray) -> int:
        """Return the required prefix overlap ``m`` with the lowest estimated cost for this set.

        Probing a prefix scans the posting list of each of its tokens. At most one in ``m`` postings
        yields a candidate with ``m`` matches, and each candidate is verified against the full set.
        """
        max_missing = self.rule.spare(len(tokens))
        posting_counts = np.cumsum(
            self._list_lengths[tokens[: max_missing + MAX_MATCHES] >> 56]
        )[max_missing:]
        verify_cost = len(tokens) / SHINGLES_PER_POSTING
        costs = [
            n_postings + n_postings / m * verify_cost
            for m, n_postings in enumerate(posting_counts.tolist(), 1)
        ]
        return 1 + costs.index(min(costs)) if costs else 0


def quantize_frequencies(counters: np.ndarray) -> np.ndarray:
    """Quantize each counter to one byte on a log scale, after subtracting the 1st percentile."""
    excess = (counters - np.quantile(counters, 0.01)).clip(min=0)
    return (LEVELS_PER_DOUBLING * np.log2(1 + excess)).clip(max=255).astype(np.uint8)


def _serialize_stripe(stripe_id: int, stripe: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"stripe": [stripe_id], "packed": [zstandard.compress(stripe, 1)]}
    )
