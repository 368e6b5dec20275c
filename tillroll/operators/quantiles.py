"""Exact quantile scoring that scales to any number of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, inline, lit, struct, when

from tillroll.operators.ordering import add_cumulative_weight


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` for each named, non-null metric.

    A row's score is ``1 + floor(levels * W / N)``, where ``W`` of the ``N`` rows have a strictly
    lower value, so ties get the same score. Only distinct values are sorted; each row is then
    compared with the ``levels - 1`` thresholds at which the score increases. ``df`` is scanned
    more than once.
    """
    entries = [
        struct(lit(index).alias("score"), metric.alias("merit"))
        for index, metric in enumerate(metrics.values())
    ]
    counts = df.select(inline(array(*entries))).groupBy("score", "merit").count()
    cumulative_df, n_entries = add_cumulative_weight(counts, "count", "score", "merit")
    n_rows = max(1, n_entries // len(metrics))

    def get_bucket(rank: Column) -> Column:
        return call_function("div", rank * levels, lit(n_rows))

    n_lower = col("weight_before") - col("score").cast("bigint") * n_rows
    increment = get_bucket(n_lower + col("count")) - get_bucket(n_lower)
    thresholds = (
        cumulative_df.select("score", "merit", increment.alias("rise"))
        .filter("rise > 0")
        .collect()
    )

    def build_score(index: int, metric: Column) -> Column:
        increments = (
            when(metric > threshold.merit, threshold.rise).otherwise(0)
            for threshold in thresholds
            if threshold.score == index
        )
        return sum(increments, lit(1))

    return df.withColumns(
        {
            name: build_score(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )
