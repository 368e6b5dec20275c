"""Formats conversations as training texts with loss masks, attachments and token counts."""

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import groupby, starmap
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tillroll.llm.chat_parts import (
    ChatTemplate,
    ConversationRenderer,
    parse_turns,
    unescape,
)
from tillroll.llm.tasks import broadcast, map_partition_rows, make_row_udf
from tillroll.operators.ordering import add_row_positions
from tillroll.sources.scratch import stage

_PART_FIELDS = (
    "type string, text string, uri string, width int, height int, seconds double"
)
PARTS_SCHEMA = f"array<struct<{_PART_FIELDS}, pages array<struct<{_PART_FIELDS}>>>>"
FORMATTED_SCHEMA = """struct<text string, n_turns bigint, n_tokens bigint,
    loss_spans array<struct<start int, end int>>,
    attachments array<struct<type string, uri string, start int, n_tokens bigint>>>"""
DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
    loss_sha256 string, formatted_chars bigint, n_tokens bigint, n_attachments bigint"""

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RUN_CHARS = 4096
_RUN_PATTERN = re.compile(rf"\S{{1,{MAX_RUN_CHARS}}}|\s{{1,{MAX_RUN_CHARS}}}")


class TokenCounter:
    """Counts tokens using a ``.tiktoken`` rank file, loaded from ``$TOKENIZER_DIR`` by default."""

    def __init__(self, path: str | None = None) -> None:
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        lines = map(bytes.split, rank_file.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            rank_file.name,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def __call__(self, text: str) -> int:
        """Count tokens, chunking very long words because BPE is quadratic in word length."""
        runs = _RUN_PATTERN.finditer(text) if len(text) > MAX_RUN_CHARS else ()
        bounds = [
            0,
            *(run.end() for run in runs if len(run[0]) == MAX_RUN_CHARS),
            len(text),
        ]
        return sum(
            len(self._encoding.encode_ordinary(text[a:b]))
            for a, b in zip(bounds, bounds[1:])
        )


def to_text_turns(df: DataFrame) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to turns with a single text part."""
    part = struct(lit("text").alias("type"), "text")
    return df.select("conv_id", "turn", "role", array(part).alias("parts"))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
    max_turns: int = 1024,
) -> DataFrame:
    """Render turns (conv_id, turn, role, parts) as one row per conversation; see ``chat_parts``.

    ``parts`` follows ``PARTS_SCHEMA``, and unused fields may be omitted. The result has conv_id,
    ``piece``, ``is_split`` and the fields of ``FORMATTED_SCHEMA``. Conversations longer than
    ``max_turns`` are split into pieces of that size, numbered from 0 and distributed across tasks.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and content. Duplicate rows
    are kept. A null role, text or parts list is treated as empty. Rows with a null conv_id form one
    conversation. Text is never truncated, other columns are not read, and empty input produces an
    empty result.
    """
    counter_broadcast = broadcast(turns_df.sparkSession, TokenCounter(vocabulary))

    def render_conversation(conversation: list[dict]) -> tuple:
        renderer = ConversationRenderer(template, counter_broadcast.value)
        for turn in conversation:
            renderer.add_turn(turn["role"], turn["parts"])
        n_turns = len(conversation)
        return (
            renderer.text,
            n_turns,
            renderer.n_tokens,
            renderer.loss_spans,
            renderer.attachments,
        )

    schema = StructType.fromDDL(
        f"conv_id bigint, turn bigint, role string, parts {PARTS_SCHEMA}"
    )
    role = coalesce("role", lit("")).alias("role")
    entry = struct(isnull("turn").alias("unnumbered"), "turn", role, "parts").alias(
        "entry"
    )
    pieces_df = (
        _split_long_conversations(
            turns_df.select(*schema.names).to(schema).select("conv_id", entry),
            max_turns,
        )
        .groupBy("conv_id", "piece", "is_split")
        .agg(sort_array(collect_list("entry")).alias("turns"))
        .withColumn(
            "formatted", make_row_udf(render_conversation, FORMATTED_SCHEMA)("turns")
        )
    )
    return pieces_df.select("conv_id", "piece", "is_split", "formatted.*")


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums for round-trip validation.

    The result follows ``DIGEST_SCHEMA``. ``turns_sha256`` covers each turn's role and content, each
    followed by a newline. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the
    loss mask. Split conversations are hashed incrementally, one piece at a time.
    """

    def digest_partition(pieces: Iterator[dict]) -> Iterator[tuple]:
        return starmap(
            _digest_conversation, groupby(pieces, lambda piece: piece["conv_id"])
        )

    unsplit_df = formatted_df.filter("NOT is_split")
    split_df = formatted_df.filter("is_split").repartition("conv_id")
    split_df = split_df.sortWithinPartitions("conv_id", "piece")
    return map_partition_rows(unsplit_df, digest_partition, DIGEST_SCHEMA).union(
        map_partition_rows(split_df, digest_partition, DIGEST_SCHEMA)
    )


def _split_long_conversations(entries_df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``piece`` and ``is_split`` columns. Only long conversations need row numbering."""
    turn_counts_df = entries_df.groupBy(col("conv_id").alias("long_id")).count()
    long_ids_df = stage(
        turn_counts_df.filter(col("count") > max_turns).select("long_id")
    )
    unsplit_cols = {"piece": lit(0).cast("long"), "is_split": lit(False)}
    if long_ids_df.isEmpty():
        return entries_df.withColumns(unsplit_cols)

    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    long_df = entries_df.join(long_ids_df, join_condition, "left_semi")
    # Duplicate rows are interchangeable; a unique tiebreaker spreads them across range partitions.
    long_df = stage(long_df.withColumn("serial", monotonically_increasing_id()))
    numbered_df, _ = add_row_positions(long_df, "conv_id", "entry", "serial")
    starts_df = (
        numbered_df.groupBy("conv_id").agg(F.min("position")).toDF("long_id", "start")
    )
    pieces_df = numbered_df.join(stage(starts_df), join_condition).select(
        *entries_df.columns, expr(f"(position - start) div {max_turns}"), lit(True)
    )
    return (
        entries_df.join(long_ids_df, join_condition, "left_anti")
        .withColumns(unsplit_cols)
        .union(pieces_df)
    )


def _digest_conversation(conv_id: int | None, pieces: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = n_chars = n_tokens = n_attachments = 0
    for piece in pieces:
        for role, content in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_chars += len(piece["text"])
        n_tokens += piece["n_tokens"]
        n_attachments += len(piece["attachments"])
    digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return conv_id, n_turns, *digests, n_chars, n_tokens, n_attachments
