"""Read corpus tables and transform documents while preserving their other columns."""

from collections.abc import Callable, Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from tillroll.functions.columns import ColumnOrName
from tillroll.llm.tasks import decode, make_text_udf

# The join key includes the text hash so findings never attach to another text with the same id.
DOCUMENT_KEY = ["doc_id", "text_key"]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_text_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", xxhash64("text"))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join ``findings``, which must be unique on ``DOCUMENT_KEY``, using null-safe keys."""
    key_aliases = {name: f"found_{name}" for name in DOCUMENT_KEY}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return docs.join(
        findings.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())


def transform_documents(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    reads: Collection[str] = ("doc_id", "text"),
    adds: Collection[str] = (),
) -> DataFrame:
    """Apply ``transform`` and return the columns of ``docs`` followed by those in ``adds``.

    ``transform`` receives the columns in ``reads`` plus ``text_key``. All other columns pass
    through under temporary aliases so they cannot collide with its intermediate columns.
    """
    aliases = [
        name if name in reads else f"carried_{i}" for i, name in enumerate(docs.columns)
    ]
    transformed = transform(with_text_key(docs.toDF(*aliases)))
    alias_pairs = zip(aliases, docs.columns)
    original_columns = [
        col(alias).alias(name)
        for alias, name in alias_pairs
        if name.lower() not in adds
    ]
    return transformed.select(*original_columns, *adds)


def decode_edited_text(data: Column) -> Column:
    """Cast a text UDF's binary output back to a string, or return null where ``text`` is null."""
    return when(col("text").isNotNull(), data.cast("string"))


def replace_spans(spans: ColumnOrName, replacement: str) -> Column:
    """Replace ``spans`` in ``text`` with ``replacement``, a format string over the span's fields.

    Spans have ``start`` and ``end`` offsets in code points and must be in ascending order.
    Overlapping spans are merged.
    """

    def replace_batch(
        texts: list[bytes], span_lists: list[list[dict] | None]
    ) -> Iterator[bytes]:
        return (
            replace_spans_in_bytes(data, text_spans, replacement)
            for data, text_spans in zip(texts, span_lists)
        )

    return decode_edited_text(make_text_udf(replace_batch, "binary")("text", spans))


def replace_spans_in_bytes(
    data: bytes, spans: list[dict] | None, replacement: str
) -> bytes:
    """Replace the spans in a single encoded text. See ``replace_spans``."""
    if not spans:
        return data
    text, parts, cursor = decode(data), [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], replacement.format(**span)]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]]).encode()
