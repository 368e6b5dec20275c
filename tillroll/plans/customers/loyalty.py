"""Jobs for loyal customers, defined as cards used every month in neighbourhood stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tillroll.functions.dates import (
    Period,
    calendar_month,
    day_of_week,
    month_index,
    month_start,
    shift_month,
)
from tillroll.functions.money import safe_divide, to_cents, total
from tillroll.operators.coverage import filter_fully_covered_rows
from tillroll.operators.frequency import count_visits, most_frequent, rank_values
from tillroll.operators.profiles import build_card_profiles, summarise_visits
from tillroll.operators.selection import filter_card_receipts, filter_stores_by_format
from tillroll.operators.units import Units, index_units
from tillroll.plans.defaults import LOYALTY_FORMAT, LOYALTY_MONTHS, LOYALTY_YEAR
from tillroll.sources.sinks import write_partitions, write_table
from tillroll.sources.warehouse import Source, read_tables


def build_card_visits(
    receipts: DataFrame, stores: DataFrame, period: Period | None, store_format: str
) -> DataFrame:
    """Return card receipts at stores (``plant``) of one format, with region, month and weekday."""
    return (
        filter_card_receipts(receipts, period)
        .join(filter_stores_by_format(stores, [store_format]), "store_id")
        .select(
            "card_no",
            "txn_date",
            "txn_id",
            calendar_month(),
            day_of_week(),
            "revenue",
            "region_name",
            col("store_id").alias("plant"),
        )
    )


def loyalty_visits(
    spark: SparkSession,
    source: Source,
    *,
    period: Period | None = LOYALTY_YEAR,
    store_format: str = LOYALTY_FORMAT,
) -> DataFrame:
    """Load the receipts used to build customer profiles, with region, month and weekday."""
    return build_card_visits(
        *read_tables(spark, source, "receipts", "stores"), period, store_format
    )


def build_loyal_profiles(visits: DataFrame, months: int) -> DataFrame:
    """Build profiles for cards with visits in exactly ``months`` distinct months of the year."""
    profiles = build_card_profiles(summarise_visits(visits))
    return to_loyal_report(profiles, months, ("plant", "weekday"))


def to_loyal_report(
    profiles: DataFrame, months: int, favourite_cols: Sequence[str]
) -> DataFrame:
    """Filter profiles to loyal cards and select totals, averages and the requested favourites."""
    return profiles.filter(col("active_months") == months).select(
        "zloyid",
        "total_rto",
        "total_traffic",
        "n_plants",
        safe_divide("total_rto", "total_traffic").alias("avg_check"),
        safe_divide("total_rto", lit(months)).alias("avg_monthly_rto"),
        safe_divide("total_traffic", lit(months)).alias("avg_monthly_traffic"),
        "n_regions",
        *(f"most_freq_{column}" for column in favourite_cols),
    )


def loyal_customer_profile(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    months: int = LOYALTY_MONTHS,
    store_format: str = LOYALTY_FORMAT,
    output: str | None = None,
    files: int = 1,
) -> DataFrame:
    """Write spend, visits, favourite store and favourite weekday of each card used every month.

    One row per card (``zloyid``): revenue (``total_rto``), receipts (``total_traffic``), stores
    (``n_plants``), regions, and averages per receipt and month. Favourites are chosen by receipt
    count, with ties broken by the lowest value; weekday 1 is Sunday. ``output`` is overwritten
    with ``files`` Parquet files. Each is written by a single task, so increase ``files`` when
    there are tens of millions of loyal cards.
    """
    visits = loyalty_visits(spark, source, period=period, store_format=store_format)
    return write_table(
        build_loyal_profiles(visits, months), output, "loyal_customer_profile", files
    )


def loyal_customer_receipts(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    months: int = LOYALTY_MONTHS,
    store_format: str = LOYALTY_FORMAT,
) -> DataFrame:
    """Extract all receipts of the cards used every month, with region, month and weekday."""
    visits = loyalty_visits(spark, source, period=period, store_format=store_format)
    return filter_fully_covered_rows(visits, "card_no", "month", months)


def customer_store_ranking(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    store_format: str = LOYALTY_FORMAT,
) -> DataFrame:
    """Rank each card's stores by visit count, breaking ties by the lowest store id."""
    visits = loyalty_visits(spark, source, period=period, store_format=store_format)
    counts = count_visits(visits, "card_no", col("plant").alias("store_id"))
    return rank_values(counts, "card_no", "store_id", "visit_cnt", "store_rank")


def rolling_loyal_profiles(
    spark: SparkSession,
    source: Source,
    *,
    rebuild: Period | None = None,
    months: int = LOYALTY_MONTHS,
    store_format: str = LOYALTY_FORMAT,
    output: str | None = None,
) -> DataFrame:
    """Write loyal card profiles for every rolling window of ``months`` calendar months.

    The table is partitioned by ``last_month``, the window's final month. If ``rebuild`` is set,
    only the partitions for the months in that period are recomputed and overwritten.
    """
    rebuild_months, input_period = None, None
    if rebuild:
        rebuild_months = rebuild.month_starts()
        input_period = Period(
            shift_month(rebuild.first, 1 - months), rebuild.last
        ).whole_months()
    monthly_df = (
        loyalty_visits(spark, source, period=input_period, store_format=store_format)
        .groupBy("card_no", "plant", month_start())
        .agg(total().alias("revenue"), count("txn_id").alias("visits"))
    )
    profiles = (
        _explode_complete_windows(monthly_df, months)
        .groupBy("card_no", "last_month", "plant")
        .agg(total().alias("revenue"), F.sum("visits").alias("visits"))
        .groupBy(col("card_no").alias("zloyid"), "last_month")
        .agg(
            total().alias("total_rto"),
            F.sum("visits").alias("total_traffic"),
            count("*").alias("n_plants"),
            most_frequent("plant", "visits").alias("most_freq_plant"),
        )
    )
    return write_partitions(
        profiles, output, "rolling_loyal_profiles", "last_month", rebuild_months
    )


def load_loyal_card_units(
    spark: SparkSession, source: Source, period: Period, store_format: str
) -> Units:
    """Load the cards used in every month of the period, each with its monthly spend in cents."""
    months = dict.fromkeys(day.month for day in period.month_starts())
    monthly_spend = (
        F.sum(when(col("month") == month, col("cents"))) for month in months
    )
    series_df = (
        loyalty_visits(spark, source, period=period, store_format=store_format)
        .withColumn("cents", coalesce(to_cents("revenue"), lit(0.0)))
        .groupBy("card_no")
        .agg(array(*monthly_spend).alias("series"))
        .filter(forall("series", isnotnull))
    )
    return index_units(series_df, "card_no")


def _explode_complete_windows(monthly_df: DataFrame, months: int) -> DataFrame:
    """Explode each row into the rolling windows covering it where the card is active every month.

    Uses gaps-and-islands: month index minus rank is constant within a run of consecutive months.
    A complete window must lie within one run, so infrequently used cards produce no rows.
    """
    rank = dense_rank().over(Window.partitionBy("card_no").orderBy("month"))
    run_window = Window.partitionBy("card_no", "run")
    return (
        monthly_df.withColumn("run", month_index("month") - rank)
        .withColumns(
            {
                "earliest": greatest(
                    "month", add_months(F.min("month").over(run_window), months - 1)
                ),
                "latest": least(
                    add_months("month", months - 1), F.max("month").over(run_window)
                ),
            }
        )
        .filter("earliest <= latest")
        .withColumn(
            "last_month", expr("explode(sequence(earliest, latest, INTERVAL 1 MONTH))")
        )
    )
