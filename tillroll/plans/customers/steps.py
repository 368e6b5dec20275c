"""Intermediate steps of the customer profile, exposed as tables for tracing metric lineage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    size,
)

from tillroll.functions.dates import Period
from tillroll.functions.money import safe_divide, total
from tillroll.operators.coverage import find_fully_covered_entities
from tillroll.operators.frequency import count_visits, most_frequent, rank_values
from tillroll.plans.customers.loyalty import (
    to_loyal_report,
    build_loyal_profiles,
    loyalty_visits,
)
from tillroll.plans.defaults import LOYALTY_MONTHS, LOYALTY_YEAR
from tillroll.sources.warehouse import Source


def visits_by_month(
    spark: SparkSession, source: Source, *, period: Period = LOYALTY_YEAR
) -> DataFrame:
    """Aggregate cards, visits and revenue by month; a sparse month means fewer loyal cards."""
    return _aggregate_visits(loyalty_visits(spark, source, period=period), "month")


def visits_by_weekday(
    spark: SparkSession, source: Source, *, period: Period = LOYALTY_YEAR
) -> DataFrame:
    """Aggregate cards, visits and revenue by weekday (1 = Sunday)."""
    return _aggregate_visits(loyalty_visits(spark, source, period=period), "weekday")


def store_averages(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    months: int = LOYALTY_MONTHS,
) -> DataFrame:
    """Return each store's card revenue per receipt and per month, as a baseline for profiles."""
    visit_count = count("txn_id")
    return (
        loyalty_visits(spark, source, period=period)
        .groupBy("plant")
        .agg(
            safe_divide(total(), visit_count).alias("avg_check"),
            safe_divide(total(), lit(months)).alias("avg_monthly_rto"),
            safe_divide(visit_count, lit(months)).alias("avg_monthly_traffic"),
        )
    )


def loyal_cards(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    months: int = LOYALTY_MONTHS,
) -> DataFrame:
    """Return the cards that are active in exactly ``months`` distinct months of the year."""
    visits = loyalty_visits(spark, source, period=period)
    return find_fully_covered_entities(visits, "card_no", "month", months)


def visit_counts(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    by: str = "weekday",
) -> DataFrame:
    """Count each card's visits by weekday, or by month, plant or region_name."""
    return count_visits(loyalty_visits(spark, source, period=period), "card_no", by)


def visit_ranking(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    by: str = "weekday",
) -> DataFrame:
    """Rank each card's ``by`` values by visit count, breaking ties by lowest value, nulls last."""
    counts = visit_counts(spark, source, period=period, by=by)
    return rank_values(counts, "card_no", by, "visit_cnt", "value_rank")


def customer_favourite(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    by: str = "plant",
) -> DataFrame:
    """Return each card's most frequent ``by`` value (store by default) as ``most_freq_<by>``."""
    return (
        visit_counts(spark, source, period=period, by=by)
        .groupBy(col("card_no").alias("zloyid"))
        .agg(most_frequent(by, "visit_cnt").alias(f"most_freq_{by}"))
    )


def customer_metrics(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    months: int = LOYALTY_MONTHS,
) -> DataFrame:
    """Return each loyal card's totals, counts and averages, without the ``most_freq_*`` columns."""
    profiles = build_loyal_profiles(
        loyalty_visits(spark, source, period=period), months
    )
    return profiles.drop("most_freq_plant", "most_freq_weekday")


def customer_features(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    months: int = LOYALTY_MONTHS,
    favourites: tuple[str, ...] = ("plant", "weekday"),
) -> DataFrame:
    """Return each loyal card's metrics and the most frequent value of each ``favourites`` column.

    Both are derived from a single pre-aggregation of the receipts, in which the rows per card are
    bounded by the distinct combinations of store and the selected columns.
    """
    summary = (
        loyalty_visits(spark, source, period=period)
        .groupBy(*dict.fromkeys(["card_no", "plant", "region_name", *favourites]))
        .agg(
            total().alias("revenue"),
            count("txn_id").alias("visits"),
            bit_or(expr("shiftleft(1, month)")).alias("months"),
        )
        .repartition("card_no")
    )
    visit_count_cols = {
        f"visits_by_{column}": F.sum("visits").over(
            Window.partitionBy("card_no", column)
        )
        for column in favourites
    }
    by_card = summary.withColumns(visit_count_cols).groupBy(
        col("card_no").alias("zloyid")
    )
    profiles = by_card.agg(
        bit_count(bit_or("months")).alias("active_months"),
        total().alias("total_rto"),
        F.sum("visits").alias("total_traffic"),
        size(collect_set("plant")).cast("bigint").alias("n_plants"),
        size(collect_set("region_name")).cast("bigint").alias("n_regions"),
        *(
            most_frequent(c, f"visits_by_{c}").alias(f"most_freq_{c}")
            for c in favourites
        ),
    )
    return to_loyal_report(profiles, months, favourites)


def _aggregate_visits(visits: DataFrame, key: str) -> DataFrame:
    return visits.groupBy(key).agg(
        count_distinct("card_no").alias("n_cards"),
        count("txn_id").alias("n_visits"),
        total().alias("revenue"),
    )
