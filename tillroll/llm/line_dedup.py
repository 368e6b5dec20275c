"""Deduplicates lines repeated across documents, such as menus, footers and notices.

Only 128-bit line hashes are shuffled. They are range-partitioned and sorted by hash, document and
position, and one streaming pass finds the first occurrence of each. The result is a run-length
encoded bitmap per document, which can be stored and applied to the texts later.
"""

from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tillroll.llm.documents import (
    DOCUMENT_KEY,
    transform_documents,
    decode_edited_text,
    join_findings,
    with_text_key,
)
from tillroll.llm.occurrences import find_first_occurrences
from tillroll.llm.tasks import decode, make_text_udf
from tillroll.sources.scratch import stage


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return bitmaps of the lines to keep: (doc_id, text_key, n_lines, n_dropped, keep), no text.

    Texts are split on line feeds, and a null or empty text counts as one empty line. A line's dedup
    key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_chars`` code points and appears in at least ``min_documents`` documents, it is kept only
    in the document with the largest id, including any repeats there. ``keep`` lists the runs of
    kept lines as (start, length).

    Rows that share an id count as one document, and duplicate rows share one bitmap. Rows with a
    null id are not counted and keep all their lines. Texts may be of any length, other columns are
    not read, and empty input yields no bitmaps.
    """

    def hash_line(line: bytes) -> bytes | None:
        key = line.strip()
        is_long_enough = len(decode(key[: 4 * min_chars])) >= min_chars
        return xxhash.xxh3_128_digest(key) if is_long_enough else None

    def hash_lines(texts: list[bytes]) -> Iterator[list[bytes | None]]:
        return (
            [hash_line(line) for line in text.lower().split(b"\n")] for text in texts
        )

    line_hashes = make_text_udf(hash_lines, "array<binary>")("text")
    hashed = stage(with_text_key(docs).select(*DOCUMENT_KEY, line_hashes.alias("keys")))
    lines = hashed.select(
        bitwise_not("doc_id").alias("rank"),
        "text_key",
        posexplode("keys").alias("position", "key"),
    ).dropna()
    dropped_lines = (
        find_first_occurrences(lines, "key", "rank", min_documents)
        .filter("rank != first.rank")
        .groupBy(bitwise_not("rank").alias("doc_id"), "text_key")
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    line_counts = hashed.groupBy(*DOCUMENT_KEY).agg(
        F.max(size("keys")).alias("n_lines")
    )
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    return line_counts.join(dropped_lines, DOCUMENT_KEY, "left").select(
        *DOCUMENT_KEY,
        col("n_lines").cast("long"),
        size(dropped_positions).cast("long").alias("n_dropped"),
        _kept_line_ranges(dropped_positions, col("n_lines")).alias("keep"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each text to the lines its bitmap keeps, and add ``n_lines`` and ``n_dropped``.

    Texts that have no bitmap, or have changed since their bitmap was built, are left unchanged.
    """

    def filter_lines(
        texts: list[bytes], run_lists: list[list[dict] | None]
    ) -> Iterator[bytes]:
        for text, runs in zip(texts, run_lists):
            if runs is not None:
                lines = text.split(b"\n")
                kept_slices = (
                    lines[run["start"] : run["start"] + run["length"]] for run in runs
                )
                text = b"\n".join(map(b"\n".join, kept_slices))
            yield text

    filtered_text = decode_edited_text(
        make_text_udf(filter_lines, "binary")("text", "keep")
    )
    return transform_documents(
        docs,
        lambda df: join_findings(df, bitmaps).withColumn("text", filtered_text),
        adds=("n_lines", "n_dropped"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove the lines that ``build_keep_bitmaps`` drops, keeping rows even if no lines remain."""
    return transform_documents(
        docs,
        lambda df: apply_bitmaps(df, build_keep_bitmaps(df, min_chars, min_documents)),
    )


def _kept_line_ranges(dropped_positions: Column, n_lines: Column) -> Column:
    runs = zip_with(
        array_prepend(transform(dropped_positions, lambda position: position + 1), 0),
        array_append(dropped_positions, n_lines),
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
