"""Customer lifecycle jobs: acquisition, retention and churn.

Receipts are reduced to each card's distinct days or months before any sort. This limits skew:
even for a shared till card, the rows sent to one task are bounded by the number of dates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
)

from tillroll.functions.dates import Period, month_index, month_start
from tillroll.functions.money import coalesce_zero, safe_divide, total, sum_or_zero
from tillroll.functions.sequences import (
    longest_consecutive_run,
    consecutive_diffs,
    twice_median,
)
from tillroll.operators.quantiles import add_quantile_scores
from tillroll.operators.selection import filter_card_receipts, filter_not_null
from tillroll.plans.defaults import LOYALTY_YEAR
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_table


def customer_rfm_scores(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    levels: int = 5
) -> DataFrame:
    """Score every card from 1 to ``levels`` on recency, frequency and spend.

    A score is the card's exact quantile among all cards, and ties get the same score.
    Recency is the number of days from the last purchase to the day after the period.
    """
    cards = materialize(
        filter_card_receipts(read_table(spark, source, "receipts"), period)
        .groupBy("card_no")
        .agg(
            datediff(lit(period.day_after), F.max("txn_date")).alias("recency_days"),
            count("txn_id").alias("frequency"),
            sum_or_zero().alias("spend"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("spend"),
    }
    return add_quantile_scores(cards, metrics, levels)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for cohorts of cards by first purchase month.

    Months in which a cohort made no purchases are included, up to the latest month in the data.
    """
    months_since_cohort = month_index("month") - month_index("cohort")
    activity = materialize(
        filter_card_receipts(read_table(spark, source, "receipts"))
        .groupBy("card_no", month_start())
        .agg(total().alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("card_no")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_active"), total().alias("revenue"))
        .withColumn("months_since", months_since_cohort)
    )
    latest_month = activity.agg(F.max("month")).scalar()
    grid = (
        activity.filter("months_since = 0")
        .select(
            "cohort", col("n_active").alias("cohort_size"), latest_month.alias("month")
        )
        .withColumn("months_since", explode(sequence(lit(0), months_since_cohort)))
    )
    n_active = coalesce("n_active", lit(0))
    return grid.join(activity, ["cohort", "months_since"], "left").select(
        "cohort",
        "months_since",
        "cohort_size",
        n_active.alias("n_active"),
        safe_divide(n_active, "cohort_size").alias("retention"),
        coalesce_zero("revenue").alias("revenue"),
    )


def customer_monthly_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, reactivated and churned cards per store and month.

    A card is retained (``n_kept``) if it was also active in the previous month, reactivated
    (``n_back``) if it was only active before that, and churned (``n_lost``) in its first inactive
    month. No churn is reported after the latest month in the data.
    """
    window = Window.partitionBy("store_id", "card_no").orderBy("month")
    prev_active_month = lag("month").over(window)
    next_active_month = lead("month").over(window)
    next_month = add_months("month", 1)
    flows = materialize(
        filter_not_null(
            filter_card_receipts(read_table(spark, source, "receipts")), "store_id"
        )
        .select("store_id", "card_no", month_start())
        .distinct()
        .withColumns(
            {
                "expected": add_months(prev_active_month, 1),
                "following": next_active_month,
            }
        )
        .groupBy("store_id", "month")
        .agg(
            count_if(col("expected").isNull()).alias("n_new"),
            count_if(col("expected") == col("month")).alias("n_kept"),
            count_if(col("expected") < col("month")).alias("n_back"),
            count_if(~next_month.eqNullSafe(col("following"))).alias("n_leaving"),
        )
    )
    churn_df = flows.filter(
        (col("n_leaving") > 0) & (col("month") < flows.agg(F.max("month")).scalar())
    ).select("store_id", next_month.alias("month"), col("n_leaving").alias("n_lost"))
    return (
        flows.drop("n_leaving")
        .join(churn_df, ["store_id", "month"], "full")
        .fillna(0, ["n_new", "n_kept", "n_back", "n_lost"])
    )


def customer_visit_rhythm(spark: SparkSession, source: Source) -> DataFrame:
    """Compute purchase regularity metrics for each card.

    Returns the number of shopping days, the median and maximum gap between them, and the longest
    streak of consecutive months with a purchase.
    """
    return (
        filter_card_receipts(read_table(spark, source, "receipts"))
        .groupBy("card_no")
        .agg(sort_array(collect_set("txn_date")).alias("days"))
        .withColumns(
            {
                "gaps": sort_array(consecutive_diffs(transform("days", unix_date))),
                "months": array_distinct(transform("days", month_index)),
            }
        )
        .select(
            "card_no",
            size("days").cast("bigint").alias("n_days"),
            (twice_median("gaps") / 2).alias("median_gap"),
            array_max("gaps").alias("max_gap"),
            longest_consecutive_run("months").alias("longest_streak"),
        )
    )
