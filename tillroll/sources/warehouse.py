"""Read warehouse tables by name from a directory of Parquet tables or from the catalog."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.files import Location
from tillroll.sources.schemas import enforce_schema, get_declared_schema


@dataclass(frozen=True)
class Warehouse:
    """The warehouse location and its table and column name mappings.

    If ``folder`` is set, table ``name`` is the Parquet file or directory
    ``<folder>/<name>.parquet``. Otherwise it is the catalog table ``name``. ``names`` and
    ``columns`` map canonical table and column names to those in your warehouse, such as
    ``{"receipts": "sales.till_headers"}`` and ``{"txn_id": "receipt_no"}``.
    """

    folder: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for table in self.names:
            get_declared_schema(table)

    @classmethod
    def of(cls, source: Source) -> Warehouse:
        return source if isinstance(source, Warehouse) else cls(os.fspath(source))

    def name(self, table: str) -> str:
        return self.names.get(table, table)

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.name(table)}.parquet"

    def in_our_terms(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(
            {
                source_col: canonical_col
                for canonical_col, source_col in self.columns.items()
            }
        )


Source = Warehouse | str | os.PathLike


def read_table(
    spark: SparkSession, source: Source, table: str, strict: bool = False
) -> DataFrame:
    """Read a table and enforce its declared schema. Raises ``SchemaError`` on a mismatch."""
    warehouse = Warehouse.of(source)
    if warehouse.folder is None:
        df = spark.table(warehouse.name(table))
    else:
        path = warehouse.path(table)
        df = spark.read.schema(_get_stored_schema(spark, table, path)).parquet(path)
    return enforce_schema(warehouse.in_our_terms(df), table, strict)


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def stream_table(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing files and then any new ones, enforcing its declared schema."""
    warehouse = Warehouse.of(source)
    # By default, the file source skips new files with a modification time over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if warehouse.folder is None:
        df = reader.table(warehouse.name(table))
    else:
        path = warehouse.path(table)
        reader = reader.schema(_get_stored_schema(spark, table, path))
        if Location(spark, path).is_file():
            # The file source requires a directory or a glob, so match the single file with a glob.
            parent_dir, file_name = path.rsplit("/", 1)
            path = f"{parent_dir}/{{{file_name}}}"
        df = reader.parquet(path)
    return enforce_schema(warehouse.in_our_terms(df), table)


def _get_stored_schema(spark: SparkSession, table: str, path: str) -> StructType:
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"table {table}: {path} does not exist")
    return _read_footer(spark, path, location.modified_at())


@lru_cache(maxsize=256)
def _read_footer(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Infer the Parquet schema. This runs a Spark job, so it is cached until the table changes."""
    return spark.read.parquet(path).schema
