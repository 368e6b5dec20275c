"""Parquet tables with exactly-once loads that remain readable during writes.

A load writes changed partitions to new directories, then commits by appending a small entry to
the ledger (the transaction log). The entry lists the loads applied so far and each table's
current directories. Readers use the latest entry, so they never see a partial load. Existing
files are never overwritten or deleted.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillroll.sources.files import Location
from tillroll.sources.scratch import materialize

FOLDERS_PER_TIER = 16


@dataclass(frozen=True)
class Load:
    """Identifies an input batch. ``mark`` increases monotonically within each ``feed``."""

    feed: str
    mark: int = 0


@dataclass(frozen=True)
class StoredTable:
    """A table definition: name, DDL schema and integer SQL partition expression.

    Files are sorted by the ``order`` columns, so filters on them benefit from data skipping.
    """

    name: str
    columns: str
    partition: str = "0"
    order: tuple[str, ...] = ()


class TableStore:
    """Manages a job's tables in a single directory. Supports only one writer at a time.

    The writer passes the ``settings`` its results depend on. They are persisted with the tables,
    and a later run with different settings is rejected to avoid mixing inconsistent results.
    Any ``notes`` set during a load are committed atomically with its writes.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings: object) -> None:
        self.spark = spark
        self.folder = folder
        self._settings = {name: str(value) for name, value in settings.items()}
        self._open_newest_entry()

    def has(self, load: Load) -> bool:
        return load.feed in self.loads and load.mark <= self.loads[load.feed]

    def apply(
        self, load: Load, update_fn: Callable[..., object], *args: object
    ) -> bool:
        """Run ``update_fn(self, *args)`` and commit all its writes atomically.

        Does nothing and returns False if the load has already been applied.
        """
        if self.has(load):
            return False
        try:
            update_fn(self, *args)
            loads = self.loads | {load.feed: load.mark}
            entry = {"settings": self._settings, "loads": loads, "tables": self._tables}
            self._entry(self.version + 1).publish_text(
                json.dumps(entry | {"notes": self.notes})
            )
        finally:
            self._open_newest_entry()
        return True

    def read(
        self, table: StoredTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. A running load sees its own writes."""
        folders = [
            folder
            for partition, folders in self._partitions(table).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        return self._read_folders(table, folders)

    def is_empty(self, table: StoredTable) -> bool:
        """Return whether the table is empty, using only ledger metadata."""
        return not any(self._partitions(table).values())

    def partitions_of(self, table: StoredTable, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, or ``[]`` if the table has no partitions."""
        if not self._partitions(table):
            return []
        return [
            str(row[0]) for row in df.selectExpr(table.partition).distinct().collect()
        ]

    def append(
        self,
        table: StoredTable,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append ``df`` to the table and return the appended rows, read back from storage.

        Uses tiered compaction: once a partition has ``FOLDERS_PER_TIER`` directories in one tier,
        their rows are passed through ``compact_fn`` and rewritten to the next tier. This keeps the
        directory count low while rewriting each row only once per tier.
        """
        written = self._write(table, df)
        partition_folders, new_folders, tier = self._partitions(table), written, 0
        while new_folders:
            for partition, folder in new_folders.items():
                partition_folders.setdefault(partition, []).append(folder)
            to_compact = []
            for folders in (partition_folders[partition] for partition in new_folders):
                if (
                    sum(f"/tier{tier}-" in folder for folder in folders)
                    == FOLDERS_PER_TIER
                ):
                    to_compact += folders[-FOLDERS_PER_TIER:]
                    del folders[-FOLDERS_PER_TIER:]
            tier += 1
            new_folders = to_compact and self._write(
                table, compact_fn(self._read_folders(table, to_compact)), tier
            )
        return self._read_folders(table, written.values())

    def merge(
        self,
        table: StoredTable,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Replace the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        Returns the new contents of those partitions. Other partitions are not read or written.
        ``updates`` is evaluated twice, so materialize it if it is expensive to compute.
        """
        affected_partitions = self.partitions_of(table, updates)
        written = self._write(
            table, merge_fn(self.read(table, affected_partitions), updates)
        )
        self._partitions(table).update(
            {partition: [] for partition in affected_partitions}
        )
        self._partitions(table).update(
            {part: [folder] for part, folder in written.items()}
        )
        return self._read_folders(table, written.values())

    def upsert(
        self, table: StoredTable, updates: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Insert ``updates``, replacing existing rows that have the same non-null key."""
        return self.merge(
            table,
            materialize(updates),
            lambda existing, new: existing.join(
                new, list(key_cols), "left_anti"
            ).unionByName(new),
        )

    def clear(self) -> None:
        """Truncate all tables as part of the current load."""
        for table in self._tables.values():
            table["partitions"].clear()

    def unused_folders(self) -> list[str]:
        """List directories superseded by later loads or orphaned by failed ones, for cleanup."""
        unused = []
        for name, table in self._tables.items():
            referenced = {
                folder for folders in table["partitions"].values() for folder in folders
            }
            for write_folder in self._subfolders(name):
                unused += [
                    folder
                    for folder in self._subfolders(write_folder)
                    if folder not in referenced
                ]
        return [f"{self.folder}/{folder}" for folder in unused]

    def _subfolders(self, folder: str) -> list[str]:
        names = Location(self.spark, f"{self.folder}/{folder}").children()
        return [f"{folder}/{name}" for name in names]

    def _entry(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/ledger/{version:010d}.json")

    def _open_newest_entry(self) -> None:
        entry_names = Location(self.spark, f"{self.folder}/ledger").children()
        self.version = int(entry_names[-1].removesuffix(".json")) if entry_names else 0
        entry = json.loads(self._entry(self.version).read_text()) if entry_names else {}
        for name, value in entry.get("settings", {}).items():
            if self._settings.setdefault(name, value) != value:
                raise ValueError(
                    f"the tables in {self.folder} were built with {name} {value}"
                )
        self.loads: dict[str, int] = entry.get("loads", {})
        self.notes: dict[str, object] = entry.get("notes", {})
        self._tables: dict[str, dict] = entry.get("tables", {})

    def _partitions(self, table: StoredTable) -> dict[str, list[str]]:
        metadata = self._tables.setdefault(
            table.name, {"by": table.partition, "partitions": {}}
        )
        if metadata["by"] != table.partition:
            raise ValueError(
                f"table {table.name} is partitioned by {metadata['by']}, not by {table.partition}"
            )
        return metadata["partitions"]

    def _write(
        self, table: StoredTable, df: DataFrame, tier: int = 0
    ) -> dict[str, str]:
        """Write ``df`` to a new directory and return each partition's subdirectory."""
        folder = f"{table.name}/tier{tier}-{uuid4().hex}"
        (
            df.to(StructType.fromDDL(table.columns))
            .withColumn("part", expr(table.partition))
            .hint("rebalance", "part")
            .sortWithinPartitions("part", *table.order)
            .write.partitionBy("part")
            .parquet(f"{self.folder}/{folder}")
        )
        return {
            subfolder.rpartition("=")[2]: subfolder
            for subfolder in self._subfolders(folder)
        }

    def _read_folders(self, table: StoredTable, folders: Collection[str]) -> DataFrame:
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return self.spark.read.schema(table.columns).parquet(*paths)
