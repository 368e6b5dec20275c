"""The store panel: weekly revenue for stores that are eligible for an experiment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillroll.functions.dates import Period, iso_week
from tillroll.functions.money import to_cents, total
from tillroll.operators.coverage import filter_fully_covered_rows
from tillroll.operators.selection import (
    filter_by_period,
    filter_not_null,
    filter_stores_by_format,
)
from tillroll.operators.units import Units, index_units
from tillroll.plans.defaults import STUDY_AREA, STUDY_FORMAT, STUDY_PERIOD
from tillroll.sources.warehouse import Source, read_table, read_tables

AREA_KEY = ("store_format", "subject_code")


@dataclass(frozen=True)
class Scope:
    """Store filters and date range for a study.

    A store is included if it was active in exactly ``weeks`` ISO weeks of the period. By
    default, it must be active in every week that overlaps the period.
    """

    period: Period = STUDY_PERIOD
    store_format: str = STUDY_FORMAT
    area: int = STUDY_AREA
    weeks: int | None = None

    @property
    def n_weeks(self) -> int:
        return len(self.period.iso_weeks()) if self.weeks is None else self.weeks

    def stores(self, stores: DataFrame) -> DataFrame:
        return filter_stores_by_format(stores, [self.store_format], self.area)


DEFAULT_SCOPE = Scope()


def store_week_revenue(
    spark: SparkSession, source: Source, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Sum revenue (``total_rto``) per store and ISO week, for all stores with a receipt."""
    receipts = filter_not_null(
        filter_by_period(read_table(spark, source, "receipts"), period), "store_id"
    )
    return receipts.groupBy("store_id", iso_week()).agg(total().alias("total_rto"))


def store_week_panel(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return weekly revenue in long format for stores that were active in every week.

    Any receipt counts as activity. A week's revenue is null if all its receipt amounts are null.
    """
    weekly_revenue = _load_weekly_revenue(spark, source, scope)
    return (
        weekly_revenue.withColumn(
            "n_weeks", count("*").over(Window.partitionBy("store_id"))
        )
        .filter(col("n_weeks") == scope.n_weeks)
        .drop("n_weeks")
    )


def store_week_pivot(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pivot the panel to wide format: one row per store and one ``w<number>`` column per week.

    Null revenue is preserved, but stores with null revenue in every week are dropped.
    """
    weeks = scope.period.iso_weeks()
    week_cols = [f"w{week}" for week in weeks]
    return (
        store_week_panel(spark, source, scope=scope)
        .groupBy("store_id")
        .pivot("week", weeks)
        .agg(F.max("total_rto").cast("double"))
        .toDF("store_id", *week_cols)
        .dropna(how="all", subset=week_cols)
    )


def store_week_coverage(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Report each store's study eligibility, with the first failed check for ineligible stores."""
    store_activity = (
        store_week_revenue(spark, source, period=scope.period)
        .groupBy("store_id")
        .agg(collect_list("week").alias("weeks"), count("total_rto").alias("n_amounts"))
    )
    weeks = coalesce("weeks", array())
    status = (
        when(~col("store_format").eqNullSafe(scope.store_format), "other_format")
        .when(~col("subject_code").eqNullSafe(scope.area), "other_area")
        .when(size(weeks) < scope.n_weeks, "missing_weeks")
        .when(size(weeks) > scope.n_weeks, "extra_weeks")
        .when(col("n_amounts") < scope.n_weeks, "null_week")
        .otherwise("eligible")
    )
    return (
        read_table(spark, source, "stores")
        .join(store_activity, "store_id", "left")
        .select(
            "store_id",
            size(weeks).alias("active_weeks"),
            array_except(lit(sorted(scope.period.iso_weeks())), weeks).alias(
                "missing_weeks"
            ),
            status.alias("status"),
        )
    )


def load_panel_series(spark: SparkSession, source: Source, scope: Scope) -> DataFrame:
    """Load the eligible stores in scope, with weekly revenue in cents as a ``series`` array."""
    return load_series_in_scope(spark, source, scope).filter("complete")


def load_panel_units(spark: SparkSession, source: Source, scope: Scope) -> Units:
    """Index the stores from ``load_panel_series`` as a single pool of units."""
    return index_units(load_panel_series(spark, source, scope), "store_id")


def load_area_series(spark: SparkSession, source: Source, period: Period) -> DataFrame:
    """Load series like ``load_panel_series``, for all stores with a non-null format and area."""
    weekly_revenue = store_week_revenue(spark, source, period=period)
    stores = filter_not_null(read_table(spark, source, "stores"), *AREA_KEY)
    series = _build_weekly_series(weekly_revenue, period, len(period.iso_weeks()))
    return series.filter("complete").join(stores, "store_id")


def receipts_in_period(
    spark: SparkSession, source: Source, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return all loyalty and non-loyalty receipts in the study period with their ISO week."""
    receipts = filter_by_period(read_table(spark, source, "receipts"), period)
    return receipts.select("store_id", "txn_date", iso_week(), "revenue")


def study_candidates(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the stores in the study's format and area with their receipt count for the period."""
    receipts, stores = read_tables(spark, source, "receipts", "stores")
    receipt_counts = (
        filter_by_period(receipts, scope.period).groupBy("store_id").count()
    )
    return (
        scope.stores(stores)
        .join(receipt_counts, "store_id", "left")
        .select("store_id", coalesce("count", lit(0)).alias("n_receipts"))
    )


def active_store_receipts(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the panel's source receipts, from stores that were active in every week."""
    receipts = receipts_in_period(spark, source, period=scope.period).join(
        scope.stores(read_table(spark, source, "stores")), "store_id", "left_semi"
    )
    return filter_fully_covered_rows(receipts, "store_id", "week", scope.n_weeks)


def panel_stores(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the stores eligible for group sampling: those with non-null revenue in every week."""
    return load_panel_series(spark, source, scope).select("store_id")


def numeric_panel(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the long-format panel with revenue cast to double, for tools lacking decimals."""
    panel = store_week_panel(spark, source, scope=scope)
    return panel.withColumn("total_rto", col("total_rto").cast("double"))


def load_series_in_scope(
    spark: SparkSession, source: Source, scope: Scope
) -> DataFrame:
    """Load series like ``load_panel_series``, including stores where ``complete`` is false."""
    return _build_weekly_series(
        _load_weekly_revenue(spark, source, scope), scope.period, scope.n_weeks
    )


def _load_weekly_revenue(
    spark: SparkSession, source: Source, scope: Scope
) -> DataFrame:
    weekly_revenue = store_week_revenue(spark, source, period=scope.period)
    return weekly_revenue.join(
        scope.stores(read_table(spark, source, "stores")), "store_id", "left_semi"
    )


def _build_weekly_series(
    weekly_revenue: DataFrame, period: Period, n_weeks: int
) -> DataFrame:
    """Build ``weeks`` and ``series`` arrays for stores with exactly ``n_weeks`` active weeks.

    ``complete`` is true if none of those weeks has null revenue.
    """
    period_weeks = period.iso_weeks()
    week_position = array_position(lit(period_weeks), col("week"))
    entry = struct(week_position, "week", to_cents("total_rto").alias("cents"))
    sorted_entries = sort_array(collect_list(entry))
    series = (
        weekly_revenue.groupBy("store_id")
        .agg(
            sorted_entries["week"].alias("weeks"),
            sorted_entries["cents"].alias("series"),
            (count("total_rto") == n_weeks).alias("complete"),
        )
        .filter(size("weeks") == n_weeks)
    )
    if (
        n_weeks < len(period_weeks)
        and series.filter("complete").select("weeks").distinct().count() > 1
    ):
        raise ValueError(
            f"the stores with {n_weeks} weeks in {period} traded in different weeks, "
            "so their series cannot be compared"
        )
    return series
