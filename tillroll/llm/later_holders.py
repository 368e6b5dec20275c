"""Fallback search for seeds whose first occurrence did not extend to a matching passage.

Each such occurrence (a query) is compared with the seed's other earlier occurrences (the sources),
using a context window of words around the seed. Occurrences of a frequent seed are hash-partitioned
into blocks, and each tile pairs one query block with one source block. Within a tile, an n-gram
index and an edit distance bound prune sources that share only a phrase, such as a boilerplate
sentence. The remaining sources are aligned in id order until one yields a passage.

A seed's earliest occurrences are searched first. Most queries that have a match find it there, so
only the unmatched queries are compared with the remaining blocks.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import TYPE_CHECKING

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    least,
    lit,
    lpad,
    pmod,
    rpad,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.chaining import MAX_GAP_EDITS, Anchor, align_chain, find_best_chains
from tillroll.llm.tasks import map_partition_rows
from tillroll.operators.frequency import top_n_per_group
from tillroll.sources.scratch import stage

if TYPE_CHECKING:
    from tillroll.llm.substring_dedup import PassageRule

BLOCK_HOLDERS = 4096
INITIAL_SOURCE_COUNT = 32
SOURCE_BLOCK_SIZE = 512
TILE_KEY = ["seed", "asker_block", "source_block"]
_DOCUMENT_KEY_SCHEMA = "struct<doc_id bigint, text_key bigint>"
_MATCH_SCHEMA = f"""document {_DOCUMENT_KEY_SCHEMA}, at bigint, source {_DOCUMENT_KEY_SCHEMA}, source_at bigint,
    anchors array<struct<at int, source_at int, length int>>"""
_ROW_BITS = 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_fallback_anchors(
    docs: DataFrame, seeds: DataFrame, queries: DataFrame, rule: "PassageRule"
) -> DataFrame:
    """Return (document, source, anchor) rows for each query's lowest-id source with a passage.

    ``docs`` has (document, words), with a four-byte hash per word. ``seeds`` has (document, seed,
    at) for every occurrence of the short seeds, and ``queries`` is a subset of its rows.
    """
    search = _Search(rule)
    occurrences = stage(
        seeds.join(stage(queries.select("seed").distinct()), "seed").distinct()
    )
    earliest = top_n_per_group(
        occurrences, ["seed"], ["document", "at"], BLOCK_HOLDERS // 8, "early"
    )
    occurrences_by_doc = (
        occurrences.join(queries.withColumn("asks", lit(True)), seeds.columns, "left")
        .join(earliest, seeds.columns, "left")
        .groupBy("document")
        .agg(collect_list(struct("seed", "at", "asks", "early")).alias("sites"))
    )
    windows = transform("sites.at", lambda at: search.surroundings(col("words"), at))
    contexts = docs.join(occurrences_by_doc.hint("merge"), "document").withColumn(
        "words", windows
    )
    contexts = contexts.select("document", inline(arrays_zip("sites", "words")))
    contexts = stage(contexts.select("document", "words", "sites.*"))

    matches = stage(
        _find_first_source_matches(
            contexts.filter("asks"), contexts.filter("early IS NOT NULL"), search
        )
    )
    remaining = contexts.filter("early IS NULL")
    unmatched = stage(
        remaining.filter("asks").join(matches, ["document", "at"], "left_anti")
    )
    matches = matches.unionByName(
        _find_first_source_matches(unmatched, remaining, search)
    )
    return matches.select(
        "document", "tie.source", explode("tie.anchors").alias("anchor")
    )


def _find_first_source_matches(
    queries: DataFrame, sources: DataFrame, search: "_Search"
) -> DataFrame:
    """Return each query's first matching source as ``tie``, omitting unmatched queries."""
    occurrences = queries.withColumn("asks", lit(True)).unionByName(
        sources.withColumn("asks", lit(False))
    )
    block_counts = occurrences.groupBy("seed").agg(
        ceil(count_if("asks") / BLOCK_HOLDERS).alias("n_asking"),
        ceil(count_if(~col("asks")) / BLOCK_HOLDERS).alias("n_offering"),
    )
    is_query = col("asks")
    row_hash = xxhash64("document", "at")
    n_replicas = when(is_query, col("n_offering")).otherwise(col("n_asking"))
    tiled = (
        occurrences.join(
            stage(block_counts.filter("n_asking > 0 AND n_offering > 0")), "seed"
        )
        .withColumn("opposite", explode(sequence(lit(0), n_replicas - 1)))
        .select(
            "seed",
            when(is_query, pmod(row_hash, "n_asking")).otherwise(col("opposite")),
            when(is_query, col("opposite")).otherwise(pmod(row_hash, "n_offering")),
            col("document").cast(_DOCUMENT_KEY_SCHEMA),
            "at",
            "words",
            "asks",
        )
        .toDF(*TILE_KEY, "document", "at", "words", "asks")
    )
    # Tiles are small but CPU-heavy, so fix the partition count to stop AQE coalescing them by size.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_tiles = tiled.repartition(n_partitions, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "document", "at"
    )
    first_match = F.min(struct("source", "source_at", "anchors")).alias("tie")
    return (
        map_partition_rows(sorted_tiles, search.in_tiles, _MATCH_SCHEMA)
        .groupBy("document", "at")
        .agg(first_match)
    )


class _Search:
    """Searches windows of word hashes, centered on a seed and zero-padded beyond the text.

    A passage starts and ends with ``run`` matching words; otherwise its outermost edits would cost
    more than they gain. It reaches ``min_words`` within ``margin`` words of any of its seeds, on
    diagonals up to ``band`` away.
    """

    def __init__(self, rule: "PassageRule") -> None:
        words_per_edit = math.ceil(1 / rule.max_error)
        self._rule = rule
        self._run = min(rule.seed_words, words_per_edit - 1)
        self._band = math.ceil(rule.max_error * rule.min_words) + MAX_GAP_EDITS
        self._margin = (
            rule.min_words
            - rule.seed_words
            + MAX_GAP_EDITS * words_per_edit
            + self._band
        )
        self._seed_stop = self._margin + rule.seed_words

    def surroundings(self, words: Column, at: Column) -> Column:
        """Return the context window around the seed at position ``at`` of the hashed ``words``."""
        n_before = least(at, lit(self._margin))
        window = substring(
            words, 4 * (at - n_before) + 1, 4 * (n_before + self._seed_stop)
        )
        right_padded = rpad(window, 4 * (n_before + self._seed_stop), lit(bytes(1)))
        return lpad(right_padded, 4 * (self._margin + self._seed_stop), lit(bytes(1)))

    def in_tiles(self, occurrences: Iterator[dict]) -> Iterator[tuple]:
        for _, tile in groupby(occurrences, itemgetter(*TILE_KEY)):
            rows_by_role = {True: {}, False: {}}
            for row in tile:
                rows_by_role[row["asks"]][*row["document"].values(), row["at"]] = row
            queries, sources = (list(rows.values()) for rows in rows_by_role.values())
            if queries and sources:
                yield from self._in_tile(queries, sources)

    def _in_tile(self, queries: list[dict], sources: list[dict]) -> Iterator[tuple]:
        first_by_window = {}
        sources = [
            source
            for source in sources
            if first_by_window.setdefault(source["words"], source) is source
        ]
        chain_through_seed = lru_cache(BLOCK_HOLDERS)(self._chain_through_seed)
        (query_ids, query_words), (source_ids, source_words) = _to_arrays(
            queries
        ), _to_arrays(sources)
        ngrams = _ngram_hashes(source_words, self._run)
        index = np.sort(
            (ngrams | np.arange(len(ngrams), dtype=np.uint64)[:, None])[ngrams != 0]
        )
        index = index[np.append(True, index[1:] != index[:-1])]
        postings = (index % 2**_ROW_BITS).astype(np.int32)
        ngrams = _ngram_hashes(query_words, self._run)
        n_earlier = np.searchsorted(source_ids, query_ids).astype(np.uint64)
        starts = index.searchsorted(ngrams)
        stops = index.searchsorted(ngrams | n_earlier[:, None])
        is_selective = self._telling_runs(stops - starts)
        by_position = np.zeros(
            (source_words.shape[1] + 2 * self._band, len(source_words)),
            source_words.dtype,
        )
        by_position[self._band : -self._band] = source_words.T
        for row in np.flatnonzero(is_selective.any(axis=1)):
            query = queries[row]
            is_candidate = np.zeros(len(sources), bool)
            for start, stop in set(
                zip(starts[row, is_selective[row]], stops[row, is_selective[row]])
            ):
                is_candidate[postings[start:stop]] = True
            for source_row in self._close_enough(
                query_words[row], by_position, np.flatnonzero(is_candidate)
            ):
                source = sources[source_row]
                if chain := chain_through_seed(query["words"], source["words"]):
                    query_offset, source_offset = (
                        query["at"] - self._margin,
                        source["at"] - self._margin,
                    )
                    anchors = [
                        (a.at + query_offset, a.source_at + source_offset, a.length)
                        for a in chain
                    ]
                    yield query["document"], query["at"], source["document"], source[
                        "at"
                    ], anchors
                    break

    def _telling_runs(self, posting_counts: np.ndarray) -> np.ndarray:
        """Flag the shared n-grams outside the most common span of ``min_words - 1`` words."""
        n_span_ngrams = self._rule.min_words - self._run
        prefix_sums = np.cumsum(posting_counts, axis=1)
        span_start = (
            prefix_sums[:, n_span_ngrams:] - prefix_sums[:, :-n_span_ngrams]
        ).argmax(axis=1)[:, None] + 1
        positions = np.arange(posting_counts.shape[1])
        return (posting_counts > 0) & (
            (positions < span_start) | (positions >= span_start + n_span_ngrams)
        )

    def _close_enough(
        self, words: np.ndarray, by_position: np.ndarray, candidates: np.ndarray
    ) -> Iterator:
        """Yield the ``candidates`` that could have a passage, given a lower bound on the edits.

        The bound counts only words with no match within the band. ``by_position`` has one column
        per source, so each step is vectorized across sources.
        """
        rule = self._rule
        ngram_size = self._run
        width = len(words)
        edit_budget = rule.max_error * np.arange(width + 1, dtype=np.float32)[:, None]
        min_end = max(self._seed_stop, rule.min_words)
        max_start = np.minimum(
            np.arange(min_end, width + 1) - rule.min_words, self._margin
        )
        for batch in np.split(
            candidates, range(INITIAL_SOURCE_COUNT, len(candidates), SOURCE_BLOCK_SIZE)
        ):
            shifted = sliding_window_view(
                by_position.take(batch, axis=1).ravel(), width * len(batch)
            )
            found_in_band = (shifted[:: len(batch)] == words.repeat(len(batch))).any(
                axis=0
            )
            misses = np.zeros((width + 1, len(batch)), np.min_scalar_type(width))
            misses[1:] = ~found_in_band.reshape(width, -1) | (words == 0)[:, None]
            misses = _prefix_scan(np.add, misses)
            slack = edit_budget - misses
            run_matches = misses[ngram_size:] == misses[:-ngram_size]
            start_slack = np.where(
                run_matches[: self._margin + 1], slack[: self._margin + 1], np.inf
            )
            span_slack = (
                slack[min_end:] - _prefix_scan(np.minimum, start_slack)[max_start]
            )
            yield from batch[
                (run_matches[min_end - ngram_size :] & (span_slack > -1e-3)).any(axis=0)
            ]

    def _chain_through_seed(
        self, query_window: bytes, source_window: bytes
    ) -> list[Anchor] | None:
        rule = self._rule
        both = np.frombuffer(query_window + source_window, np.uint32).reshape(2, -1)
        # Replace the source's zero padding with None so that it cannot match the query's padding.
        query_words = both[0].tolist()
        source_words = [word or None for word in both[1].tolist()]
        for chain in self._chains(both):
            for start, stop, *_ in align_chain(
                chain, query_words, source_words, rule.max_error
            ):
                if start <= self._margin and stop >= max(
                    self._seed_stop, start + rule.min_words
                ):
                    return [anchor for anchor in chain if start <= anchor.at < stop]
        return None

    def _chains(self, both: np.ndarray) -> Iterator[list[Anchor]]:
        """Yield the seed alone (usually enough), then viable chains of runs at least as long."""
        rule = self._rule
        yield [Anchor(self._margin, self._margin, rule.seed_words)]
        runs = _find_matching_runs(both, self._run)
        at, _, length = anchors = runs[:, runs[2] >= rule.seed_words]
        extends_right = self._may_go_on(anchors, runs)
        extends_left = self._may_go_on(_reverse_runs(anchors), _reverse_runs(runs))
        is_viable = (
            (extends_left | (at <= self._margin))
            & (extends_right | (at + length >= self._seed_stop))
            & (extends_left | extends_right | (length >= rule.min_words))
        )
        if viable_anchors := set(zip(*anchors[:, is_viable].tolist())):
            yield from filter(
                viable_anchors.intersection, find_best_chains(zip(*anchors.tolist()))
            )

    def _may_go_on(self, anchors: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Check if each anchor can extend, which needs a following run within the gap limit."""
        at, source_at, length = anchors[:, :, None]
        gap = runs[0] - (at + length)
        source_gap = runs[1] - (source_at + length)
        is_reachable = (abs(gap - source_gap) <= MAX_GAP_EDITS) & (
            gap <= MAX_GAP_EDITS * self._run
        )
        return (
            is_reachable & (np.minimum(gap, source_gap) + runs[2] >= self._run)
        ).any(axis=1)


def _find_matching_runs(both: np.ndarray, length: int) -> np.ndarray:
    """Return an (at, source_at, length) column per maximal match of at least ``length`` words."""
    query_ngrams, source_ngrams = _ngram_hashes(both, length)
    size = len(query_ngrams) + 2
    is_match = np.zeros((size, size), bool)
    is_match[1:-1, 1:-1] = (query_ngrams[:, None] == source_ngrams) & (
        source_ngrams != 0
    )
    is_match = is_match.ravel()
    at, source_at = np.divmod(
        np.flatnonzero(is_match[size + 1 :] != is_match[: -size - 1]), size
    )
    # Run starts and ends alternate along each diagonal.
    starts, ends = np.argsort(source_at - at, kind="stable").reshape(-1, 2).T
    return np.array(
        [at[starts], source_at[starts], at[ends] - at[starts] + length - 1], np.int32
    )


def _reverse_runs(runs: np.ndarray) -> np.ndarray:
    """Mirror the run coordinates, as if both texts were reversed."""
    at, source_at, length = runs
    return np.array([-at - length, -source_at - length, length])


def _prefix_scan(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Compute ``ufunc.accumulate`` in place by doubling, as NumPy's version is not vectorized."""
    step = 1
    while step < len(values):
        values[step:] = ufunc(values[step:], values[:-step])
        step *= 2
    return values


def _to_arrays(occurrences: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(row["words"] for row in occurrences), np.uint32)
    return np.array([row["document"]["doc_id"] for row in occurrences]), words.reshape(
        len(occurrences), -1
    )


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram, reserving the low bits for a row index. N-grams with padding hash to 0."""
    n_ngrams = words.shape[1] - length + 1
    hashes = np.zeros((len(words), n_ngrams), np.uint64)
    for offset in range(length):
        hashes += words[:, offset : offset + n_ngrams]
        hashes *= _HASH_MULTIPLIER
    hashes[(words[:, :n_ngrams] == 0) | (words[:, length - 1 :] == 0)] = 0
    return hashes >> _ROW_BITS << _ROW_BITS
