"""Tests for table readers, output sinks, and the table store."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.compare import collect_sorted
from tests.warehouses import PRODUCTS, STORES, append_data_file, make_receipt
from tillroll import Warehouse
from tillroll.plans import sales
from tillroll.plans.quality import receipt_validation
from tillroll.sources import sinks
from tillroll.sources.files import Location
from tillroll.sources.ledger import TableStore, Load, StoredTable
from tillroll.sources.schemas import SchemaError
from tillroll.sources.scratch import materialize, get_checkpoint_dir, stage
from tillroll.sources.warehouse import read_table
from tillroll.streaming import stream_store_week_revenue

NUMBERS_TABLE = StoredTable("numbers", "id bigint, label string", partition="id % 2")


def test_reads_and_streams_catalog_tables_by_mapped_name(spark, warehouse):
    warehouse_dir = warehouse(
        stores=STORES, receipts=[make_receipt(1, "2019-01-01", 3, "A", 5)]
    )
    catalog_names = {"stores": "site_shops", "receipts": "site_headers"}
    for table, catalog_name in catalog_names.items():
        read_table(spark, warehouse_dir, table).selectExpr(
            "'spare' AS note", "*"
        ).write.saveAsTable(catalog_name)
    catalog = Warehouse(names=catalog_names)
    assert collect_sorted(read_table(spark, catalog, "stores")) == STORES
    assert collect_sorted(
        stream_store_week_revenue(spark, catalog).select("total_rto")
    ) == [(5,)]


def test_reads_date_partitioned_table(spark, warehouse, tmp_path):
    warehouse_dir = warehouse(
        receipts=[
            make_receipt(1, "2019-01-01", 3, "A", 5),
            make_receipt(2, None, 3, "A", 5),
        ]
    )
    receipts_df = read_table(spark, warehouse_dir, "receipts")
    receipts_df.write.partitionBy("txn_date").parquet(
        str(tmp_path / "receipts.parquet")
    )
    assert collect_sorted(read_table(spark, tmp_path, "receipts")) == collect_sorted(
        receipts_df
    )


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    append_data_file(tmp_path, "pilot_stores", pa.table({"pilot_id": ["one"]}))
    expected_message = "pilot_id is string, not bigint; column store_id is missing"
    with pytest.raises(SchemaError, match=expected_message):
        read_table(spark, tmp_path, "pilot_stores")


def test_custom_column_names_and_types_are_accepted_except_by_validation(
    spark, tmp_path
):
    source_columns = {
        "receipt_no": pa.array([1], pa.int32()),
        "txn_date": [datetime(2019, 12, 8, 23, 59)],
        "store_id": [3],
        "card_no": ["A"],
        "revenue": [0.29],
    }
    append_data_file(tmp_path, "receipts", pa.table(source_columns))
    custom_warehouse = Warehouse(str(tmp_path), columns={"txn_id": "receipt_no"})
    receipts_df = read_table(spark, custom_warehouse, "receipts")
    assert collect_sorted(receipts_df) == [
        (1, date(2019, 12, 8), 3, "A", Decimal("0.29"))
    ]
    with pytest.raises(SchemaError, match="revenue is double.*loaded_at is missing"):
        receipt_validation(spark, custom_warehouse)


def test_unknown_and_missing_table_errors_include_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown table 'shops'"):
        Warehouse(names={"shops": "site_shops"})
    with pytest.raises(FileNotFoundError, match="table stores"):
        read_table(spark, tmp_path, "stores")


def test_output_file_count_follows_argument_regardless_of_row_count(spark, tmp_path):
    for n_rows, n_files, expected in [
        (100, None, 8),
        (100, 3, 3),
        (100_000, 1, 1),
        (0, 1, 1),
    ]:
        written_df = sinks.write_table(
            spark.range(0, n_rows, 1, 8), tmp_path, "numbers", n_files
        )
        assert (written_df.count(), len(list(tmp_path.glob("part-*")))) == (
            n_rows,
            expected,
        )


@pytest.mark.parametrize(
    "target", ["", "/products.parquet", "/products.parquet/part-0.parquet"]
)
def test_job_refuses_to_overwrite_source_table(spark, warehouse, target):
    warehouse_dir = warehouse(products=PRODUCTS)
    for job in (sales.weekly_category_sales, sales.weekly_sales_history):
        with pytest.raises(FileExistsError, match="holds other data"):
            job(spark, warehouse_dir, output=warehouse_dir + target)
    assert collect_sorted(read_table(spark, warehouse_dir, "products")) == PRODUCTS


def test_job_overwrites_own_failed_output_but_not_other_job_output(spark, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(3).filter("raise_error('made-up failure') IS NULL")
        sinks.write_table(failing_df, tmp_path, "first")
    assert collect_sorted(sinks.write_table(spark.range(1), tmp_path, "first")) == [
        (0,)
    ]
    with pytest.raises(FileExistsError, match="holds the result of first"):
        sinks.write_table(spark.range(1), tmp_path, "second")


def test_writing_empty_partitions_to_new_table_returns_empty_table(spark, tmp_path):
    empty_df = spark.createDataFrame([], "id bigint, day date")
    days = [date(2020, 1, 1)]
    assert (
        collect_sorted(
            sinks.write_partitions(empty_df, f"{tmp_path}/t", "job", "day", days)
        )
        == []
    )


def test_intermediate_tables_are_registered_for_cleanup_on_exit(spark, monkeypatch):
    registered = []
    original_discard = Location.discard_at_exit
    monkeypatch.setattr(
        Location,
        "discard_at_exit",
        lambda location: registered.append(location) or original_discard(location),
    )
    assert collect_sorted(stage(materialize(spark.range(2)))) == [(0,), (1,)]
    assert [location.children()[0][:5] for location in registered] == ["part-"] * 2


def test_checkpoint_dir_is_required_on_cluster():
    def make_stub_session(master: str, **conf: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", **{"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    assert get_checkpoint_dir(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))


def make_labelled_df(spark, label: str, *ids: int):
    return spark.createDataFrame(
        [(row_id, label) for row_id in ids], NUMBERS_TABLE.columns
    )


def test_load_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path))
    assert table_store.apply(
        Load("feed", 0),
        TableStore.append,
        NUMBERS_TABLE,
        make_labelled_df(spark, "old", 1, 2, 3),
    )
    even_files = table_store.read(NUMBERS_TABLE, ["0"]).inputFiles()
    upsert_args = (
        TableStore.upsert,
        NUMBERS_TABLE,
        make_labelled_df(spark, "new", 3, 5),
        ["id"],
    )
    assert table_store.apply(Load("feed", 1), *upsert_args)

    reopened = TableStore(spark, str(tmp_path))
    assert not reopened.apply(
        Load("feed", 0),
        TableStore.append,
        NUMBERS_TABLE,
        make_labelled_df(spark, "old", 1),
    )
    assert collect_sorted(reopened.read(NUMBERS_TABLE)) == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (5, "new"),
    ]
    assert reopened.read(NUMBERS_TABLE, ["0"]).inputFiles() == even_files
    assert collect_sorted(spark.read.parquet(*reopened.unused_folders())) == [
        (1, "old"),
        (3, "old"),
    ]


def test_appends_trigger_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillroll.sources.ledger.FOLDERS_PER_TIER", 2)
    table_store = TableStore(spark, str(tmp_path))
    file_counts = []
    for n in range(5):
        batch_df = make_labelled_df(spark, "any", 0, 2 * n + 2)
        table_store.apply(
            Load("feed", n),
            TableStore.append,
            NUMBERS_TABLE,
            batch_df,
            DataFrame.distinct,
        )
        file_counts.append(len(table_store.read(NUMBERS_TABLE).inputFiles()))
    assert file_counts == [1, 1, 2, 1, 2]
    assert [
        row_id for row_id, _ in collect_sorted(table_store.read(NUMBERS_TABLE))
    ] == [0, 0, 2, 4, 6, 8, 10]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.apply(
        Load("a"), TableStore.append, NUMBERS_TABLE, make_labelled_df(spark, "first", 1)
    )
    with pytest.raises(FileExistsError):
        second_writer.apply(
            Load("b"),
            TableStore.append,
            NUMBERS_TABLE,
            make_labelled_df(spark, "second", 2),
        )
    assert collect_sorted(second_writer.read(NUMBERS_TABLE)) == [(1, "first")]


def test_table_store_rejects_changed_settings_or_partitioning(spark, tmp_path):
    table_store = TableStore(spark, str(tmp_path), keyword="tea")
    table_store.apply(
        Load("a"), TableStore.append, NUMBERS_TABLE, make_labelled_df(spark, "first", 1)
    )
    with pytest.raises(ValueError, match="built with keyword tea"):
        TableStore(spark, str(tmp_path), keyword="coffee")
    with pytest.raises(ValueError, match="partitioned by id % 2"):
        table_store.read(
            StoredTable(NUMBERS_TABLE.name, NUMBERS_TABLE.columns, "id % 3")
        )
