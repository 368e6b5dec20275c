"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = [
    "text_key",
    "found",
    "keep",
    "pages",
    "node",
    "size",
    "document",
    "carried_0",
    "a.b",
]


def random_words(seed: int, n_words: int, vocabulary: int = 50_000) -> list[str]:
    """Generate random words. With the default vocabulary, different seeds rarely overlap."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bcdfghkmnp")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def mutate_words(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy with ``n_edits`` randomly chosen words replaced by new ones."""
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}x{n}" if n in positions else word for n, word in enumerate(words)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows.

    If ``clashing`` is set, append each of ``COLLIDING_COLUMNS``, filled with its own name.
    """
    table = make_document_table(rows)
    for name in COLLIDING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_document_table(rows: Iterable[tuple], id_column: str = "doc_id") -> pa.Table:
    schema = pa.schema([(id_column, pa.int64()), ("text", pa.string())])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert df.columns[: 2 + len(COLLIDING_COLUMNS)] == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
    ]
    assert {row[2 : 2 + len(COLLIDING_COLUMNS)] for row in df.collect()} == {
        tuple(COLLIDING_COLUMNS)
    }


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
