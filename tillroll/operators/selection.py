"""Common input filters for jobs. All of them are pushed down to the table scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.dates import Period
from tillroll.functions.retail import has_card, contains_keyword


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows Parquet pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def filter_by_period(df: DataFrame, period: Period | None = None) -> DataFrame:
    """Keep receipts or lines dated within ``period``, or all dated rows if it is ``None``."""
    return (
        filter_not_null(df, "txn_date") if period is None else df.filter(period.holds())
    )


def filter_card_receipts(
    receipts: DataFrame, period: Period | None = None
) -> DataFrame:
    """Keep receipts that have a date and a loyalty card, optionally limited to ``period``."""
    return filter_by_period(receipts, period).filter(has_card())


def filter_by_id_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep rows whose receipt id is between the minimum and maximum id in ``reference_df``.

    No row that would match in a join is dropped. When ids increase over time, this skips years
    of history that a date filter could not safely exclude. The bounds are collected to the
    driver because only literals can be pushed down to the scan.
    """
    min_id, max_id = reference_df.agg(F.min("txn_id"), F.max("txn_id")).first()
    return df.filter(col("txn_id").between(min_id, max_id))


def filter_stores_by_format(
    stores: DataFrame, formats: Sequence[str], area: int | None = None
) -> DataFrame:
    """Keep stores that exactly match one of ``formats``, optionally in one administrative area."""
    filtered_df = stores.filter(col("store_format").isin(list(formats)))
    return (
        filtered_df if area is None else filtered_df.filter(col("subject_code") == area)
    )


def filter_products_by_keyword(products: DataFrame, keyword: str) -> DataFrame:
    """Keep products whose level-4 category contains ``keyword`` (case-insensitive)."""
    return products.filter(contains_keyword(keyword))
