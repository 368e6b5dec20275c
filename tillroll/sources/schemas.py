"""Schema definitions and validation for the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "receipts": _build_schema(
        txn_id=LongType(),
        txn_date=DateType(),
        store_id=LongType(),
        card_no=StringType(),
        revenue=DecimalType(18, 2),
        loaded_at=TimestampNTZType(),
    ),
    "receipt_lines": _build_schema(
        txn_id=LongType(),
        txn_date=DateType(),
        store_id=LongType(),
        product_id=LongType(),
        revenue=DecimalType(18, 2),
        cost=DecimalType(18, 4),
        line_no=IntegerType(),
        loaded_at=TimestampNTZType(),
    ),
    "stores": _build_schema(
        store_id=LongType(),
        store_format=StringType(),
        region_name=StringType(),
        subject_code=IntegerType(),
    ),
    "products": _build_schema(
        product_id=LongType(), category_l2=StringType(), category_l4=StringType()
    ),
    "pilots": _build_schema(
        pilot_id=LongType(),
        title=StringType(),
        start_date=DateType(),
        end_date=DateType(),
    ),
    "pilot_stores": _build_schema(pilot_id=LongType(), store_id=LongType()),
}

OPTIONAL_COLUMNS = ("loaded_at", "line_no", "title")

COMPATIBLE_TYPES = {
    LongType: IntegralType,
    IntegerType: IntegralType,
    DecimalType: NumericType,
    DateType: (TimestampType, TimestampNTZType),
}


def get_declared_schema(table: str) -> StructType:
    if table not in SCHEMAS:
        raise ValueError(
            f"unknown table {table!r}; the tables are {', '.join(SCHEMAS)}"
        )
    return SCHEMAS[table]


def enforce_schema(df: DataFrame, table: str, strict: bool = False) -> DataFrame:
    """Cast ``df`` to the declared schema, or raise a ``SchemaError`` listing every mismatch.

    Unless ``strict`` is set, numeric and date columns may have a compatible type, and optional
    columns (used by only some jobs) may be missing. Extra columns are always dropped.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    cast_exprs, errors = [], []
    for field in get_declared_schema(table):
        actual_type = actual_types.get(field.name)
        declared_type = field.dataType.simpleString()
        if actual_type is None:
            if strict or field.name not in OPTIONAL_COLUMNS:
                errors.append(f"column {field.name} is missing")
        elif _is_compatible_type(actual_type, field.dataType, strict):
            cast_exprs.append(f"CAST({field.name} AS {declared_type}) AS {field.name}")
        else:
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {declared_type}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.selectExpr(*cast_exprs)


def _is_compatible_type(actual: DataType, declared: DataType, strict: bool) -> bool:
    # Session config determines whether timestamps are read with a time zone, so always accept both.
    if actual == declared or (actual, declared) == (
        TimestampType(),
        TimestampNTZType(),
    ):
        return True
    return not strict and isinstance(actual, COMPATIBLE_TYPES.get(type(declared), ()))
