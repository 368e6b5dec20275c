"""Weekly store sales analysis: anomaly detection, trading gaps and revenue forecasts.

Receipts are aggregated by store and week first, so each window partition has one row per week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    lit,
    median,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
    when,
)

from tillroll.functions.columns import evaluate_once
from tillroll.functions.dates import Period, week_start
from tillroll.functions.money import (
    from_cents,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from tillroll.functions.sequences import twice_median
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import filter_by_period, filter_not_null
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_table

FORECAST_START = date(2020, 5, 4)


def store_week_anomalies(
    spark: SparkSession, source: Source, *, history_weeks: int = 8, spreads: int = 5
) -> DataFrame:
    """Flag store weeks whose revenue is an outlier relative to the store's rolling median.

    ``baseline`` is the median of the preceding ``history_weeks`` weeks, all of which must have
    sales, and ``spread`` is their median absolute deviation (MAD). A week is flagged when it is
    more than ``spreads`` MADs from the baseline; ``score`` is the signed deviation in MADs.
    """
    receipts = filter_not_null(
        read_table(spark, source, "receipts"), "store_id", "txn_date", "revenue"
    )
    history_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * history_weeks, -7)
    )

    def compute_deviation_x2(cents: Column) -> Column:
        return 2 * cents - col("baseline_x2")

    # Medians are doubled and stored as integer cents to keep the comparison exact.
    abs_deviations_x2 = sort_array(
        transform("history", lambda cents: F.abs(compute_deviation_x2(cents)))
    )
    deviation_x4 = 2 * compute_deviation_x2(col("cents"))
    return (
        receipts.groupBy("store_id", week_start())
        .agg(total().alias("revenue"), (total() * 100).cast("bigint").alias("cents"))
        .withColumn("history", collect_list("cents").over(history_window))
        .filter(size("history") == history_weeks)
        .withColumn("baseline_x2", evaluate_once(twice_median(sort_array("history"))))
        .withColumn("gaps_x2", evaluate_once(abs_deviations_x2))
        .withColumn("spread_x4", twice_median("gaps_x2"))
        .filter(
            (col("spread_x4") > 0) & (F.abs(deviation_x4) > spreads * col("spread_x4"))
        )
        .select(
            "store_id",
            "week_start",
            "revenue",
            from_cents(col("baseline_x2") / 2).alias("baseline"),
            from_cents(col("spread_x4") / 4).alias("spread"),
            safe_divide(deviation_x4, "spread_x4").alias("score"),
        )
    )


def store_trading_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps of one or more full weeks without receipts between a store's active weeks."""
    receipts = filter_not_null(
        read_table(spark, source, "receipts"), "store_id", "txn_date"
    )
    prev_week = lag("week_start").over(
        Window.partitionBy("store_id").orderBy("week_start")
    )
    return (
        receipts.select("store_id", week_start())
        .distinct()
        .select(
            "store_id",
            date_add(prev_week, 7).alias("gap_start"),
            date_sub("week_start", 7).alias("gap_end"),
            (datediff("week_start", prev_week) / 7 - 1).cast("int").alias("n_weeks"),
        )
        .filter(col("n_weeks") > 0)
    )


def store_revenue_forecast(
    spark: SparkSession,
    source: Source,
    *,
    start: date = FORECAST_START,
    weeks_ahead: int = 4,
    steady_weeks: int = 8,
    history_weeks: int = 26,
    half_life: float = 3.0,
) -> DataFrame:
    """Forecast weekly revenue from ``start`` (a Monday) onward, as a baseline for pilots.

    Includes stores with receipts in each of the last ``steady_weeks`` weeks. History is adjusted
    for chain-wide seasonality and exponentially weighted with a half-life of ``half_life`` weeks.
    The forecast averages the weighted mean, which suits high-volume stores, and the weighted
    median, which is robust to a single bulk purchase. Only ``actual`` uses receipts dated on or
    after ``start``.
    """
    if start.weekday() != 0 or history_weeks < steady_weeks:
        raise ValueError(
            "start must be a Monday, and the history must cover the steady weeks"
        )
    period = Period(
        Period.before(start, 7 * history_weeks).first,
        Period.starting(start, 7 * weeks_ahead).last,
    )
    week_offset = floor(datediff("txn_date", lit(start)) / 7).cast("int")
    weekly_sales = materialize(
        filter_not_null(
            filter_by_period(read_table(spark, source, "receipts"), period), "store_id"
        )
        .groupBy("store_id", week_offset.alias("week"))
        .agg(sum_or_zero().alias("revenue"), count("*").alias("n_receipts"))
    )
    history = _adjust_for_seasonality(weekly_sales.filter("week < 0"), steady_weeks)
    return (
        _estimate_weighted_level(
            history.withColumn("weight", F.pow(2.0, col("week") / half_life))
        )
        .withColumn("week", explode(lit(list(range(weeks_ahead)))))
        .join(weekly_sales, ["store_id", "week"], "left")
        .select(
            "store_id",
            date_add(lit(start), 7 * col("week")).alias("week_start"),
            coalesce_zero("revenue").alias("actual"),
            greatest("level", lit(0.0)).alias("forecast"),
        )
    )


def _adjust_for_seasonality(history: DataFrame, steady_weeks: int) -> DataFrame:
    """Divide weekly revenue by a seasonal index based on chain-wide footfall.

    Keeps stores active in each of the last ``steady_weeks`` weeks, and zero-fills missing weeks
    after each store's first active week.
    """
    is_recent = col("week") >= -steady_weeks
    footfall = history.groupBy("week").agg(F.sum("n_receipts").alias("footfall"))
    median_footfall = footfall.filter(is_recent).agg(median("footfall")).scalar()
    seasonal_index = prepare_lookup_table(
        footfall.select(
            "week", safe_divide("footfall", median_footfall).alias("season")
        )
    )
    return (
        history.groupBy("store_id")
        .agg(count_if(is_recent).alias("n_recent"), F.min("week").alias("first_week"))
        .filter(col("n_recent") == steady_weeks)
        .select("store_id", explode(sequence("first_week", lit(-1))).alias("week"))
        .join(history.join(seasonal_index, "week"), ["store_id", "week"], "left")
        .select("store_id", "week", safe_divide("revenue", "season").alias("value"))
        .fillna(0, "value")
    )


def _estimate_weighted_level(history: DataFrame) -> DataFrame:
    """Estimate each store's ``level`` by averaging the weighted mean and median of ``value``."""
    store_window = Window.partitionBy("store_id")
    is_upper_half = 2 * F.sum("weight").over(store_window.orderBy("value")) >= F.sum(
        "weight"
    ).over(store_window)
    weighted_mean = F.sum(col("weight") * col("value")) / F.sum("weight")
    weighted_median = F.min(when(col("upper_half"), col("value")))
    return (
        history.withColumn("upper_half", is_upper_half)
        .groupBy("store_id")
        .agg(F.round((weighted_mean + weighted_median) / 2, 2).alias("level"))
    )
