"""Jobs that validate, deduplicate, upsert and export raw receipts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    to_date,
    when,
)

from tillroll.functions.money import total
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import filter_not_null
from tillroll.plans.defaults import IDS_PER_PARTITION
from tillroll.sources.ledger import TableStore, StoredTable
from tillroll.sources.loads import apply_new_loads
from tillroll.sources.scratch import resolve_output_dir, stage
from tillroll.sources.sinks import write_table
from tillroll.sources.warehouse import Source, read_table

UPSERT_CUTOFFS = (date(2019, 7, 1), date(2020, 1, 1))

DELIVERY_SCHEMA = "txn_id bigint, txn_date date, store_id bigint, card_no string, revenue decimal(18,2)"
RECEIPT_SCHEMA = f"{DELIVERY_SCHEMA}, loaded_at timestamp_ntz"
QUARANTINE = StoredTable(
    "quarantine", RECEIPT_SCHEMA, "year(loaded_at) * 100 + month(loaded_at)"
)

# Deduplication keeps the first version of a receipt when sorted by these, descending, nulls last.
PRECEDENCE_COLUMNS = ("loaded_at", "revenue", "card_no", "txn_date", "store_id")


def scan_table(
    spark: SparkSession, source: Source, *, name: str = "receipts"
) -> DataFrame:
    """Read a warehouse table by name, validating it against its declared schema."""
    return read_table(spark, source, name, strict=True)


def export_table(
    spark: SparkSession,
    source: Source,
    *,
    name: str = "receipts",
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export a warehouse table to Parquet, overwriting the output directory.

    Each task writes its own files unless ``files`` sets the number of output files.
    """
    return write_table(read_table(spark, source, name), output, f"export_{name}", files)


def receipt_validation(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Split raw receipts into clean and quarantined rows, and count each status per load date.

    The input must match the declared types exactly. Each row is written to either the ``clean`` or
    the ``quarantine`` table in ``output``, and both are overwritten. See ``add_validation_status``
    for the rules.
    """
    receipts = read_table(spark, source, "receipts", strict=True)
    validated = add_validation_status(receipts, read_table(spark, source, "stores"))
    job_name = "receipt_validation"
    is_clean = col("status") == "clean"
    output_dir = resolve_output_dir(spark, output, job_name)
    clean = write_table(
        validated.filter(is_clean).drop("status"), f"{output_dir}/clean", job_name
    )
    quarantine = write_table(
        validated.filter(~is_clean), f"{output_dir}/quarantine", job_name
    )
    return (
        quarantine.unionByName(clean.withColumn("status", lit("clean")))
        .groupBy(to_date("loaded_at").alias("load_date"), "status")
        .agg(count("*").alias("n_rows"), total().alias("revenue"))
    )


def add_validation_status(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Add a ``status`` column with each row's validation result.

    Invalid rows get the first failed check: ``no_id``, ``no_date``, ``unknown_store`` or
    ``no_revenue``. Valid rows that share an id are all marked ``conflict`` if their values differ;
    otherwise the earliest loaded row is ``clean`` and its duplicates are marked ``repeat``.
    """
    validation_error = (
        when(col("txn_id").isNull(), "no_id")
        .when(col("txn_date").isNull(), "no_date")
        .when(col("known").isNull(), "unknown_store")
        .when(col("revenue").isNull(), "no_revenue")
    )
    # Exact duplicates need a row id to distinguish them. It is nondeterministic, so stage the rows.
    staged = stage(
        receipts.join(
            stores.select("store_id", lit(True).alias("known")), "store_id", "left"
        )
        .select(*receipts.columns, validation_error.alias("fault"))
        .withColumn("row", monotonically_increasing_id())
    )
    payload = struct("txn_date", "store_id", "card_no", "revenue")
    duplicate_ids = prepare_lookup_table(
        staged.filter(col("fault").isNull())
        .groupBy("txn_id")
        .agg(
            count("*").alias("n_rows"),
            (F.min(payload) != F.max(payload)).alias("differs"),
            F.min(struct("loaded_at", "row"))["row"].alias("first_row"),
        )
        .filter("n_rows > 1")
    )
    duplicate_status = (
        when(col("differs"), "conflict")
        .when(col("row") != col("first_row"), "repeat")
        .otherwise("clean")
    )
    return staged.join(duplicate_ids, "txn_id", "left").select(
        *receipts.columns, coalesce("fault", duplicate_status).alias("status")
    )


def receipts_latest_upsert(
    spark: SparkSession,
    source: Source,
    *,
    cutoffs: Sequence[date] = UPSERT_CUTOFFS,
    catch_up: bool = True,
    ids_per_partition: int = IDS_PER_PARTITION,
    output: str | None = None,
) -> DataFrame:
    """Incrementally upsert the latest version of each receipt into a stored table.

    The most recently loaded row is kept in full, and rows with a null id are quarantined. Each run
    reads only unprocessed rows, regardless of file arrival order. ``cutoffs`` splits them into
    loads by ``loaded_at``; with ``catch_up``, all newer rows form a final load. Each load commits
    atomically and rewrites only the affected partitions, which span ``ids_per_partition`` ids each.
    """
    target_table = StoredTable(
        "receipts", RECEIPT_SCHEMA, f"txn_id div {ids_per_partition}"
    )

    def upsert(table_store: TableStore, deliveries: DataFrame) -> None:
        null_id_rows = deliveries.filter(col("txn_id").isNull())
        quarantined = table_store.read(
            QUARANTINE, table_store.partitions_of(QUARANTINE, null_id_rows)
        )
        table_store.append(QUARANTINE, null_id_rows.exceptAll(quarantined))
        table_store.merge(
            target_table, filter_not_null(deliveries, "txn_id"), _merge_latest_versions
        )

    receipts = read_table(spark, source, "receipts")
    table_store = TableStore(
        spark, resolve_output_dir(spark, output, "receipts_latest_upsert")
    )
    apply_new_loads(
        table_store, [receipts], upsert, cutoffs, catch_up, repeats_harmless=True
    )
    return table_store.read(target_table)


def _merge_latest_versions(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    return (
        existing.unionByName(deliveries)
        .groupBy("txn_id")
        .agg(F.max(struct(*PRECEDENCE_COLUMNS)).alias("latest"))
        .select("txn_id", "latest.*")
    )
