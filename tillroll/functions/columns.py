"""Helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, so the optimizer cannot inline it into each filter."""
    return explode(array(expr))
