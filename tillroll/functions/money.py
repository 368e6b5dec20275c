"""Monetary expressions. Amounts are summed as decimals and cast to double only for division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tillroll.functions.columns import ColumnOrName, as_column

REVENUE_TOTAL_TYPE = "decimal(28,2)"
MARGIN_TOTAL_TYPE = "decimal(31,4)"


def total(amount: ColumnOrName = "revenue") -> Column:
    """Sum revenue, returning null if there are no non-null amounts."""
    return F.sum(amount).cast(REVENUE_TOTAL_TYPE)


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace a null revenue total with 0."""
    return coalesce(amount, lit(0)).cast(REVENUE_TOTAL_TYPE)


def sum_or_zero(
    amount: ColumnOrName = "revenue", where: Column | None = None
) -> Column:
    """Sum revenue over the rows matching ``where``, returning 0 if there is nothing to sum."""
    return coalesce_zero(
        F.sum(amount if where is None else when(where, as_column(amount)))
    )


def line_margin() -> Column:
    """Return revenue minus cost for a receipt line, or null if the cost is null."""
    return (col("revenue") - col("cost")).alias("margin")


def total_margin(margin: ColumnOrName = "margin") -> Column:
    """Sum line margins, returning null if there are no non-null margins."""
    return F.sum(margin).cast(MARGIN_TOTAL_TYPE)


def safe_divide(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0."""
    return try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part / whole``, or null if ``whole`` is not positive (returns can exceed sales)."""
    return when(as_column(whole) > 0, safe_divide(part, whole))


def growth_rate(current: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the relative change, or null if ``earlier`` is not positive."""
    return share(current, earlier) - 1


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to a whole number of cents, stored as a double.

    Doubles add and multiply integers exactly up to 2**53, so sums of cents do not depend on
    row order, and mathematically equal distances also compare equal in floating point.
    """
    return (as_column(amount) * 100).cast("double")


def from_cents(cents: ColumnOrName) -> Column:
    return as_column(cents) / 100
