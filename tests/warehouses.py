"""Builds small warehouses for tests. All rows and card numbers are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import SCHEMAS

STUDY_WEEK_STARTS = [date(2020, 2, 24) + timedelta(weeks=week) for week in range(10)]

STORES = [
    (1, "S", "North", 77),
    (2, "O", "North", 77),
    (3, "D", "South", 77),
    (4, "D", "North", 50),
    (5, "D", "South", 77),
]
PRODUCTS = [
    (10, "Snacks", "ПОПКОРН солёный"),
    (11, "Snacks", "сладкий попкорн"),
    (12, "Snacks", "чипсы"),
    (13, "Snacks", None),
    (14, None, "поп-корн"),
]


def make_receipt(
    txn_id, txn_date, store_id, card_no, revenue, loaded_at="2020-06-30"
) -> tuple:
    return txn_id, txn_date, store_id, card_no, revenue, loaded_at


def make_receipt_line(
    txn_id,
    txn_date,
    store_id,
    product_id,
    revenue,
    cost=None,
    line_no=1,
    loaded_at="2020-06-30",
):
    return txn_id, txn_date, store_id, product_id, revenue, cost, line_no, loaded_at


def make_panel_tables(revenue_by_store: dict[int, list]) -> dict[str, list]:
    """Build store and receipt rows for a study, repeating short series to fill the ten weeks."""
    txn_ids = count(1)
    return {
        "stores": [(store_id, "D", "South", 77) for store_id in revenue_by_store],
        "receipts": [
            make_receipt(
                next(txn_ids), monday, store_id, None, amounts[week % len(amounts)]
            )
            for store_id, amounts in revenue_by_store.items()
            for week, monday in enumerate(STUDY_WEEK_STARTS)
        ],
    }


def write_warehouse(folder: Path, **tables: list[tuple]) -> str:
    for table in SCHEMAS:
        append_data_file(folder, table, tables.get(table, []))
    return str(folder)


def append_data_file(
    folder: Path | str, table: str, rows: list[tuple] | pa.Table
) -> None:
    """Append the rows to a table as a new Parquet file."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(SCHEMAS[table])
        columns = [
            [_coerce_value(row[i], field.type) for row in rows]
            for i, field in enumerate(schema)
        ]
        rows = pa.table(columns, schema)
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Spark ignores files with a leading underscore, so it never reads a partially written file.
    pq.write_table(rows, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_dirty_copy(source_dir: str, folder: Path) -> str:
    """Write a copy of a warehouse with injected nulls, duplicate rows and key skew.

    Every nullable column gets nulls. One card accounts for a third of the receipts, one product
    for a third of the lines, and one receipt ID is a hot key in both tables.
    """

    def sampled_when_clause(column: str, value: str, one_in: int) -> str:
        row_hash = f"hash(file_row_number * 977 + {len(column) * one_in})"
        return f"WHEN {row_hash} % {one_in} = 0 THEN {value}"

    non_nullable_columns = {
        "receipts": ["loaded_at"],
        "receipt_lines": ["loaded_at"],
        "stores": ["store_id"],
        "products": ["product_id"],
        "pilots": ["pilot_id"],
        "pilot_stores": ["pilot_id", "store_id"],
    }
    hot_keys = {
        ("receipts", "card_no"): ("'00000000000000'", 3),
        ("receipts", "txn_id"): ("7", 151),
        ("receipt_lines", "txn_id"): ("7", 151),
        ("receipt_lines", "product_id"): ("mode(product_id) OVER ()", 3),
    }
    for table, schema in SCHEMAS.items():
        columns = []
        for index, name in enumerate(schema.names):
            cases = (
                [sampled_when_clause(name, *hot_keys[table, name])]
                if (table, name) in hot_keys
                else []
            )
            cases.append(sampled_when_clause(name, "NULL", 61 + index))
            dirty_expr = f"CASE {' '.join(cases)} ELSE {name} END AS {name}"
            columns.append(name if name in non_nullable_columns[table] else dirty_expr)
        copies = (
            1
            if table in ("stores", "products", "pilots")
            else "1 + (hash(n) % 20 = 0)::INT"
        )
        rows = duckdb.sql(f"""
            SELECT * EXCLUDE (n, copy) FROM (
                SELECT *, unnest(range({copies})) AS copy FROM (
                    SELECT {", ".join(columns)}, file_row_number AS n
                    FROM read_parquet('{source_dir}/{table}.parquet', file_row_number = true)
                )
            )
            """)
        append_data_file(folder, table, rows.to_arrow_table())
    return str(folder)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value
