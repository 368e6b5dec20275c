"""Substring deduplication: remove exact or near-duplicate passages found in earlier documents.

1. Compute winnowed seeds of two lengths for each text. Short seeds tolerate edits; long seeds
   ensure that an exact duplicate is matched to a document containing much of it.
2. Join each seed to its first occurrence, so a passage shared by a million documents produces a
   linear rather than quadratic number of anchors.
3. Chain the anchors of each (document, source) pair (see ``chaining``).
4. For each candidate chain, fetch the surrounding word hashes from the source and align the
   chain word by word.
5. Match short seeds that no passage covers against all earlier documents containing them (see
   ``later_holders``), so documents with only fragments of a passage do not mask it. This reuses
   the word hashes staged in step 4, and only documents that gain a chain are realigned.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    shiftleft,
    size,
    struct,
)

from tillroll.llm.chaining import Anchor, align_chain, find_best_chains
from tillroll.llm.documents import (
    DOCUMENT_KEY,
    transform_documents,
    decode_edited_text,
    replace_spans_in_bytes,
)
from tillroll.llm.later_holders import find_fallback_anchors
from tillroll.llm.occurrences import find_first_occurrences
from tillroll.llm.tasks import make_row_udf, make_text_udf
from tillroll.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts, merge_spans
from tillroll.sources.scratch import stage

PAGE_WORDS = 256
HAS_SOURCE_PREDICATE = "document.doc_id != source.doc_id"
OCCURRENCE_COLUMNS = ["document", "seed", "at"]
CHAINS_SCHEMA = "array<struct<anchors array<struct<at int, source_at int, length int>>, pages array<int>>>"
PASSAGE_FIELDS = """source_doc_id bigint, first_word int, stop_word int, source_first_word int,
    source_stop_word int, n_edits int"""
FIRST_PASS_SCHEMA = f"struct<words binary, known array<struct<{PASSAGE_FIELDS}>>>"
FINDINGS_SCHEMA = f"""struct<n_words bigint, n_repeated bigint, rest binary,
    passages array<struct<start int, end int, {PASSAGE_FIELDS}>>>"""


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for detecting repeated passages.

    Passages shorter than ``min_words`` are never reported, and exact duplicates of at least
    ``sure_words`` are always found. A passage has at most ``max_error`` edits per word. Near
    duplicates are detected through matching n-grams of ``seed_words`` words; at least one in
    every ``seed_spacing`` consecutive n-grams is selected as a seed.
    """

    min_words: int = 35
    sure_words: int = 50
    max_error: float = 0.2
    seed_words: int = 8
    seed_spacing: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.seed_words < self.min_words <= self.sure_words:
            raise ValueError("seed_words, min_words and sure_words must ascend")
        if not 0 < self.max_error < 1 or self.seed_spacing < 1:
            raise ValueError(
                "max_error must lie between 0 and 1, and seed_spacing be positive"
            )


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Find passages that also occur in a document with a lower id.

    Adds ``n_words``, ``passages`` and ``n_repeated`` (the number of repeated words) to ``docs``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each passage
    records its span in code points, its source document, its word offsets in both documents, and
    the number of edits between them. Passages are sorted by position and may overlap. The first
    occurrence of a passage is not reported.

    Rows with the same id are treated as one document, and repeats within a document are ignored.
    Rows with a null id are neither searched nor used as sources. Null or empty texts have no
    passages, and long texts are not truncated. Existing columns named like an output column are
    overwritten, all others pass through, and empty input produces empty output.
    """
    return _search_passages(docs, rule, cut=False)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Like ``find_repeated_passages``, but also remove the passages. No rows are dropped."""
    return _search_passages(docs, rule, cut=True)


def _search_passages(docs: DataFrame, rule: PassageRule, cut: bool) -> DataFrame:
    def add_passages(df: DataFrame) -> DataFrame:
        seeds = _find_shared_seeds(df.filter("doc_id IS NOT NULL"), rule)
        df = df.withColumn("document", struct(*DOCUMENT_KEY)).drop(*DOCUMENT_KEY)
        chains = stage(_chains(seeds.filter(HAS_SOURCE_PREDICATE), rule))
        first_pass = stage(
            _find_first_pass_passages(
                df.select("document", "text"), seeds, chains, rule
            )
        )
        known_passages = (
            first_pass.filter(size("known") > 0).select("document", "known").distinct()
        )
        fallback_chains = stage(
            _find_fallback_chains(
                first_pass.select("document", "words"), seeds, known_passages, rule
            )
        )
        # Realign only the documents that gained a fallback chain.
        chains_to_realign = chains.join(
            fallback_chains, "document", "left_semi"
        ).unionByName(fallback_chains)
        enriched = _with_chains(df, chains_to_realign).join(
            known_passages.hint("merge"), "document", "left"
        )
        findings_udf = make_text_udf(
            lambda *columns: _iter_findings(*columns, rule, cut), FINDINGS_SCHEMA
        )
        result = enriched.withColumn(
            "found", findings_udf("text", "chains", "pages", "known")
        )
        result = result.select("*", "document.doc_id", "found.*")
        return (
            result.withColumn("text", decode_edited_text(col("rest")))
            if cut
            else result
        )

    return transform_documents(
        docs, add_passages, adds=("n_words", "n_repeated", "passages")
    )


def _with_chains(docs: DataFrame, chains: DataFrame) -> DataFrame:
    """Join each document to its ``chains`` and the source ``pages`` needed to align them."""
    chains_by_doc = chains.groupBy("document").agg(
        collect_list(struct("source", "anchors")).alias("chains")
    )
    # Sources and targets use the same columns and join key, so the shuffle is reused.
    return docs.join(chains_by_doc.hint("merge"), "document", "left").join(
        _fetch_source_pages(docs, chains).hint("merge"), "document", "left"
    )


def _find_first_pass_passages(
    docs: DataFrame, seeds: DataFrame, chains: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return hashed ``words`` and first-pass passages (``known``) for documents in ``seeds``."""

    def align_batch(
        texts: list[bytes], chain_lists: list, page_lists: list
    ) -> Iterator[tuple]:
        tokens = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        for text_idx, (doc_chains, pages) in enumerate(zip(chain_lists, page_lists)):
            hashes = _word_hashes_uint32(tokens, text_idx)
            yield hashes.tobytes(), (
                _align_passages(hashes.tolist(), doc_chains, pages, rule)
                if doc_chains
                else []
            )

    candidate_docs = seeds.select("document").distinct().hint("merge")
    enriched = _with_chains(docs, chains).join(candidate_docs, "document")
    alignment = make_text_udf(align_batch, FIRST_PASS_SCHEMA)("text", "chains", "pages")
    return enriched.select("document", alignment.alias("found")).select(
        "document", "found.*"
    )


def _find_fallback_chains(
    docs: DataFrame, seeds: DataFrame, known_passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Build additional chains from the short seeds that ``known_passages`` do not cover."""
    seeds = seeds.filter("site % 2 = 0").withColumn("at", expr("site div 2"))
    is_covered = f"exists(known, p -> p.first_word <= at AND at + {rule.seed_words} <= p.stop_word)"
    query_seeds = seeds.filter(HAS_SOURCE_PREDICATE).join(
        known_passages, "document", "left"
    )
    query_seeds = stage(
        query_seeds.filter(f"{is_covered} IS NOT TRUE")
        .select(*OCCURRENCE_COLUMNS)
        .distinct()
    )

    def build_chains(anchors: list[dict]) -> list[tuple]:
        return [
            (c, _pages_for_chain(c))
            for c in find_best_chains(Anchor(**anchor) for anchor in anchors)
        ]

    anchors = find_fallback_anchors(
        docs, seeds.select(*OCCURRENCE_COLUMNS), query_seeds, rule
    )
    doc_pairs = anchors.groupBy("document", "source").agg(
        collect_set("anchor").alias("anchors")
    )
    return doc_pairs.select(
        "document",
        "source",
        inline(make_row_udf(build_chains, CHAINS_SCHEMA)("anchors")),
    )


def _find_shared_seeds(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return seeds shared by multiple documents, with the earliest document as ``source``.

    ``site`` encodes the position and seed type: twice the word offset, plus 1 for a long seed.
    """
    long_spacing = rule.sure_words - rule.min_words + 1

    def extract_seeds(texts: list[bytes]) -> Iterator[tuple]:
        tokens = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        short_positions, short_hashes = tokens.fingerprints(
            rule.seed_words, rule.seed_spacing
        )
        long_positions, long_hashes = tokens.fingerprints(rule.min_words, long_spacing)
        sites = np.concatenate([2 * short_positions, 2 * long_positions + 1])
        order = np.argsort(sites, kind="stable")
        sites = sites[order]
        hashes = np.concatenate([short_hashes, long_hashes]).view(np.int64)[order]
        offsets = np.searchsorted(sites, 2 * tokens.bounds).tolist()
        for first_word, start, stop in zip(
            tokens.bounds.tolist(), offsets, offsets[1:]
        ):
            yield hashes[start:stop], sites[start:stop] - 2 * first_word

    seeds = make_text_udf(
        extract_seeds, "struct<seed array<bigint>, site array<bigint>>"
    )("text")
    seeds = docs.select(*DOCUMENT_KEY, inline(arrays_zip(seeds["seed"], seeds["site"])))
    shared_seeds = find_first_occurrences(
        seeds.toDF(*DOCUMENT_KEY, "seed", "site"), "seed", "doc_id"
    )
    return shared_seeds.select(
        struct(*DOCUMENT_KEY),
        "seed",
        "site",
        col("first").dropFields("site"),
        "first.site",
    ).toDF("document", "seed", "site", "source", "source_site")


def _chains(anchors: DataFrame, rule: PassageRule) -> DataFrame:
    """Return candidate chains and their source pages, dropping short coincidental matches."""
    seed_lengths = rule.seed_words, rule.min_words
    min_chain_words = min(2 * rule.seed_words, rule.min_words)

    def build_chains(packed_sites: list[int]) -> list[tuple]:
        site_pairs = (divmod(packed, 2**32) for packed in packed_sites)
        chains = find_best_chains(
            (site // 2, source_site // 2, seed_lengths[site % 2])
            for site, source_site in site_pairs
        )
        return [
            (c, _pages_for_chain(c))
            for c in chains
            if c[-1].stop - c[0].at >= min_chain_words
        ]

    packed_sites = collect_set(shiftleft("site", 32) + col("source_site"))
    doc_pairs = anchors.groupBy("document", "source").agg(packed_sites.alias("sites"))
    chains_col = make_row_udf(build_chains, CHAINS_SCHEMA)("sites")
    return doc_pairs.select("document", "source", inline(chains_col))


def _pages_for_chain(chain: list[Anchor]) -> list[int]:
    """Return the source pages a chain spans, with half a page of padding per side for extension."""
    first = max(chain[0].source_at - PAGE_WORDS // 2, 0)
    last = chain[-1].source_stop + PAGE_WORDS // 2
    return list(range(first // PAGE_WORDS, last // PAGE_WORDS + 1))


def _fetch_source_pages(docs: DataFrame, chains: DataFrame) -> DataFrame:
    """Collect, for each document, the ``pages`` of source word hashes that its chains need."""

    def extract_pages(
        texts: list[bytes], page_lists: list[list[int]]
    ) -> Iterator[list[tuple]]:
        tokens = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        for text_idx, pages in enumerate(page_lists):
            hashes = _word_hashes_uint32(tokens, text_idx)
            yield [
                (page, hashes[page * PAGE_WORDS :][:PAGE_WORDS].tobytes())
                for page in pages
            ]

    requests = chains.select("document", "source", explode("pages").alias("page"))
    requests_by_source = (
        requests.groupBy("source").agg(collect_set("page")).toDF("document", "wanted")
    )
    pages_col = make_text_udf(extract_pages, "array<struct<page int, words binary>>")(
        "text", "wanted"
    )
    pages = docs.join(requests_by_source.hint("merge"), "document").select(
        "document", inline(pages_col)
    )
    pages = pages.toDF("source", "page", "words").distinct()
    return (
        requests.join(pages.hint("merge"), ["source", "page"])
        .groupBy("document")
        .agg(collect_set(struct(*pages.columns)).alias("pages"))
    )


def _iter_findings(
    texts: list[bytes],
    chains: list,
    pages: list,
    known_passages: list,
    rule: PassageRule,
    cut: bool,
) -> Iterator[tuple]:
    tokens = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    for text_idx, doc_chains in enumerate(chains):
        matches = known_passages[text_idx] or []
        if doc_chains:
            matches = _align_passages(
                _word_hashes_uint32(tokens, text_idx).tolist(),
                doc_chains,
                pages[text_idx],
                rule,
            )
        spans = [(passage["first_word"], passage["stop_word"]) for passage in matches]
        passages = [
            {"start": start, "end": end, **passage}
            for (start, end), passage in zip(
                tokens.code_points(text_idx, spans), matches
            )
        ]
        n_repeated = sum(stop - start for start, stop in merge_spans(spans))
        deduplicated_text = (
            replace_spans_in_bytes(texts[text_idx], passages, "") if cut else None
        )
        yield int(tokens.counts[text_idx]), n_repeated, deduplicated_text, passages


def _align_passages(
    word_hashes: list[int], chains: list[dict], pages: list[dict], rule: PassageRule
) -> list:
    """Return aligned passages with their sources in text order, dropping short or nested ones."""
    hashes_by_source = defaultdict(list)
    for page in sorted(pages, key=lambda page: page["page"]):
        source_hashes = hashes_by_source[tuple(page["source"].values())]
        source_hashes += [None] * (page["page"] * PAGE_WORDS - len(source_hashes))
        source_hashes += np.frombuffer(page["words"], np.uint32).tolist()
    candidates = []
    for chain in chains:
        anchors = [Anchor(**anchor) for anchor in chain["anchors"]]
        source_hashes = hashes_by_source[tuple(chain["source"].values())]
        passages = align_chain(anchors, word_hashes, source_hashes, rule.max_error)
        candidates += [(passage, chain["source"]["doc_id"]) for passage in passages]

    selected, covered_until = [], 0
    for passage, source_id in sorted(
        candidates, key=lambda c: (c[0].first_word, -c[0].stop_word, c)
    ):
        if passage.stop_word > max(
            covered_until, passage.first_word + rule.min_words - 1
        ):
            selected.append({"source_doc_id": source_id, **passage._asdict()})
            covered_until = passage.stop_word
    return selected


def _word_hashes_uint32(tokens: TokenizedTexts, text_idx: int) -> np.ndarray:
    return tokens.hashes[tokens.bounds[text_idx] : tokens.bounds[text_idx + 1]].astype(
        np.uint32
    )
