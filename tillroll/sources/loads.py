"""Incremental loading of fact tables, processing each row exactly once.

The ledger tracks a ``loaded_at`` watermark for every input file. A late-arriving file is therefore
processed in full, regardless of how old its rows are. Only new or partially processed files are
read.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, raise_error

from tillroll.sources.ledger import TableStore, Load

log = logging.getLogger(__name__)

FEED = "files"
FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class _InputFile(NamedTuple):
    """An input file's path, min and max ``loaded_at``, and exclusive processing watermark."""

    path: str
    first: str
    last: str
    applied_before: str = str(datetime.min)

    def has_rows_for(self, cutoff: str) -> bool:
        return (
            max(self.first, self.applied_before) < cutoff
            and self.applied_before <= self.last
        )


def apply_new_loads(
    table_store: TableStore,
    tables: Sequence[DataFrame],
    update_fn: Callable[..., object],
    cutoffs: Sequence[date],
    catch_up: bool,
    repeats_harmless: bool = False,
) -> None:
    """Call ``update_fn(table_store, *dfs)`` with the rows of ``tables`` in each pending load.

    A load contains the unprocessed rows with ``loaded_at`` before its cutoff. With ``catch_up``, a
    final load contains all remaining rows. If processed files were replaced by files with an
    overlapping time range, such as after compaction, rows may be delivered twice. In that case the
    stored tables are fully rebuilt from all files in a single load, unless ``repeats_harmless``
    indicates that the update is idempotent.
    """
    watermarks = [str(datetime.combine(day, time.min)) for day in sorted(cutoffs)]
    watermarks += [str(datetime.max)] * catch_up
    known_files = {
        file_id: _InputFile(*state)
        for file_id, state in table_store.notes.get(FEED, {}).items()
    }
    new_files = {
        file_id: file
        for table in tables
        for file_id, file in _find_new_files(table, known_files).items()
    }
    removed_files = _find_removed_files(tables, known_files, new_files)
    full_refresh = not repeats_harmless and any(
        old.first <= new.last and new.first <= old.last
        for old in removed_files.values()
        for new in new_files.values()
    )
    if full_refresh:
        log.warning(
            "input files were rewritten, so the tables in %s start over",
            table_store.folder,
        )
        known_files = {
            file_id: _InputFile(*file[:3])
            for file_id, file in known_files.items()
            if file_id not in removed_files
        }
        watermarks = watermarks[-1:]
    files = known_files | new_files

    def process_load(
        table_store: TableStore, pending_files: dict[str, _InputFile], watermark: str
    ) -> None:
        if full_refresh:
            table_store.clear()
        update_fn(
            table_store,
            *(
                table.filter(_build_load_filter(pending_files, watermark))
                for table in tables
            ),
        )
        files.update(
            {
                file_id: file._replace(applied_before=watermark)
                for file_id, file in pending_files.items()
            }
        )
        table_store.notes[FEED] = files

    for watermark in watermarks:
        if pending_files := {
            file_id: file
            for file_id, file in files.items()
            if file.has_rows_for(watermark)
        }:
            table_store.apply(
                Load(FEED, table_store.loads.get(FEED, 0) + 1),
                process_load,
                pending_files,
                watermark,
            )


def _find_new_files(
    df: DataFrame, known_files: dict[str, _InputFile]
) -> dict[str, _InputFile]:
    new_rows = (
        df.filter(f"{FILE_ID_EXPR} NOT IN ({', '.join(known_files)})")
        if known_files
        else df
    )
    loaded_at = coalesce(
        "loaded_at", raise_error("a row without loaded_at is in no load")
    )
    by_file = new_rows.groupBy(expr(FILE_ID_EXPR), "_metadata.file_path")
    file_stats = by_file.agg(F.min(loaded_at), F.max(loaded_at))
    return {
        str(file_id): _InputFile(*map(str, stats))
        for file_id, *stats in file_stats.collect()
    }


def _find_removed_files(
    tables: Sequence[DataFrame],
    known_files: dict[str, _InputFile],
    new_files: dict[str, _InputFile],
) -> dict[str, _InputFile]:
    """Return the known files that were deleted or overwritten."""
    current_paths = {
        path.replace(":///", ":/") for table in tables for path in table.inputFiles()
    }
    unchanged_paths = current_paths - {file.path for file in new_files.values()}
    return {
        file_id: file
        for file_id, file in known_files.items()
        if file.path not in unchanged_paths
    }


def _build_load_filter(pending_files: dict[str, _InputFile], watermark: str) -> Column:
    file_ids_by_watermark = defaultdict(list)
    for file_id, file in pending_files.items():
        file_ids_by_watermark[file.applied_before].append(file_id)
    unprocessed_predicate = " OR ".join(
        f"{FILE_ID_EXPR} IN ({', '.join(file_ids)}) AND loaded_at >= TIMESTAMP_NTZ '{prev_watermark}'"
        for prev_watermark, file_ids in file_ids_by_watermark.items()
    )
    # The first predicate lets Spark prune the other files without opening them.
    return expr(
        f"{FILE_ID_EXPR} IN ({', '.join(pending_files)}) AND ({unprocessed_predicate}) AND loaded_at < TIMESTAMP_NTZ '{watermark}'"
    )
