"""Experimental units (stores or cards), each with a short series of measurements."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.operators.ordering import add_row_positions_with_size
from tillroll.operators.placement import add_join_hint, prepare_lookup_table


@dataclass(frozen=True)
class Units:
    """Units indexed in id order, so that sampling units reduces to sampling integers.

    ``table`` has the ``by`` columns, ``unit`` (the id), ``series`` (``array<double>``) and
    ``position``. Units with the same ``by`` values form a pool, and sampling and matching never
    cross pools. A pool occupies ``pool_size`` consecutive positions starting at ``pool``.
    """

    table: DataFrame
    count: int
    n_bytes: int
    by: tuple[str, ...] = ()

    def pools(self) -> DataFrame:
        """Return one row per pool."""
        return self.table.filter("position = pool").select(
            *self.by, "pool", "pool_size"
        )

    def seen_as(self, series: Column) -> "Units":
        """Return a copy with ``series`` replaced, keeping the same units and positions."""
        return replace(self, table=self.table.withColumn("series", series))

    def attach(
        self, rows: DataFrame, position: str, **columns: ColumnOrName
    ) -> DataFrame:
        """Left-join unit ``columns`` to ``rows`` on ``position``; unmatched rows get nulls."""
        lookup_cols = [
            as_column(column).alias(name) for name, column in columns.items()
        ]
        lookup_df = self.table.select(col("position").alias(position), *lookup_cols)
        return rows.join(add_join_hint(lookup_df, self.n_bytes), position, "left")


def index_units(series_df: DataFrame, unit_col: str, by: Sequence[str] = ()) -> Units:
    """Index and materialize a table with one row per unit; fail if a ``series`` contains nulls."""
    has_nulls = exists("series", lambda value: value.isNull())
    error_message = format_string(f"the series of {unit_col} %s has a gap", unit_col)
    validated_series = when(has_nulls, raise_error(error_message)).otherwise(
        col("series")
    )
    table, count, n_bytes = add_row_positions_with_size(
        series_df.select(
            *by, col(unit_col).alias("unit"), validated_series.alias("series")
        ),
        *by,
        "unit",
    )
    if not by:
        single_pool_cols = {
            "pool": lit(0).cast("bigint"),
            "pool_size": lit(count).cast("bigint"),
        }
        return Units(table.withColumns(single_pool_cols), count, n_bytes)
    keyed_df = table.withColumn("_pool", struct(*by))
    pools = keyed_df.groupBy("_pool").agg(
        F.min("position").alias("pool"), F.count("*").alias("pool_size")
    )
    return Units(
        keyed_df.join(prepare_lookup_table(pools), "_pool").drop("_pool"),
        count,
        n_bytes,
        tuple(by),
    )
