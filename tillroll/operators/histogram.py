"""Computes density histograms as DataFrames."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import filter_not_null
from tillroll.sources.scratch import materialize


def density_histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    n_bins: int,
    short_series: bool = False,
) -> DataFrame:
    """Compute a density histogram with ``n_bins`` rows for each series in ``group_cols``.

    Each row has the zero-based ``bin``, its edges ``lo`` and ``hi``, ``n`` and ``density``.

    Bins have equal width and span each series' own minimum to maximum, with the last bin closed; a
    constant series spans its value plus and minus 0.5. Empty bins are kept, nulls are skipped
    and decimals are binned exactly. ``df`` is scanned once, to count its distinct values. If the
    size of a series is bounded regardless of the data, set ``short_series`` to process each series
    in a single task.
    """
    if n_bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {n_bins}")
    counts = filter_not_null(df, value_col).select(
        struct(*group_cols).alias("series"), col(value_col).alias("value")
    )
    padding = when(col("least") == col("most"), lit(Decimal("0.5"))).otherwise(0)
    padded_bounds = {"low": col("least") - padding, "high": col("most") + padding}
    stat_exprs = {"least": F.min("value"), "most": F.max("value"), "size": F.sum("n")}
    if short_series:
        window_exprs = {
            name: expr.over(Window.partitionBy("series"))
            for name, expr in stat_exprs.items()
        }
        counts = counts.withColumn("n", lit(1)).withColumns(window_exprs)
    else:
        counts = materialize(
            counts.groupBy("series", "value").agg(count("*").alias("n"))
        )
        series_stats = counts.groupBy("series").agg(
            *(expr.alias(name) for name, expr in stat_exprs.items())
        )
        counts = counts.join(prepare_lookup_table(series_stats), "series")

    value_range = col("high") - col("low")
    scaled_offset = (col("value") - col("low")) * n_bins
    if isinstance(counts.schema["value"].dataType, (DoubleType, FloatType)):
        bin_index = floor(scaled_offset / value_range)
    else:
        bin_index = call_function("div", scaled_offset, value_range)

    def bin_edge(edge_index: Column) -> Column:
        inner_edge = (
            col("low").cast("double")
            + (value_range * edge_index).cast("double") / n_bins
        )
        return when(edge_index == n_bins, col("high").cast("double")).otherwise(
            inner_edge
        )

    bin_count = coalesce(try_element_at("filled_bins", "bin"), lit(0))
    series_cols = ("series", "low", "high", "size")
    return (
        counts.withColumns(padded_bounds)
        .groupBy(
            *series_cols, least(bin_index, lit(n_bins - 1)).cast("int").alias("bin")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy(*series_cols)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("filled_bins"))
        .withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1))))
        .select(
            "series.*",
            "bin",
            bin_edge(col("bin")).alias("lo"),
            bin_edge(col("bin") + 1).alias("hi"),
            bin_count.alias("n"),
            (bin_count / (col("size") * value_range.cast("double") / n_bins)).alias(
                "density"
            ),
        )
    )
