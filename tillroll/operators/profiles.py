"""Build card profiles in two aggregations, without joins or window functions.

Receipts are first aggregated by card and store. These partial aggregates can be merged across
tasks or streaming micro-batches, and every profile metric is derived from them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    when,
)

from tillroll.functions.money import total
from tillroll.operators.frequency import most_frequent

SUMMARY_KEY = ("card_no", "plant", "region_name")

# Visit count columns by weekday (1 = Sunday). Null means the card has no rows on that weekday.
WEEKDAY_VISIT_COLUMNS = {weekday: f"visits_{weekday}" for weekday in range(1, 8)}


def summarise_visits(visits: DataFrame) -> DataFrame:
    """Aggregate revenue, an active ``months`` bitmask and weekday visits by card and store."""
    visit_flag = col("txn_id").isNotNull().cast("int")
    return visits.groupBy(*SUMMARY_KEY).agg(
        total().alias("revenue"),
        bit_or(expr("shiftleft(1, month)")).alias("months"),
        *(
            F.sum(when(col("weekday") == weekday, visit_flag)).alias(name)
            for weekday, name in WEEKDAY_VISIT_COLUMNS.items()
        ),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per card and store."""
    return summaries.groupBy(*SUMMARY_KEY).agg(
        total().alias("revenue"),
        bit_or("months").alias("months"),
        *(F.sum(name).alias(name) for name in WEEKDAY_VISIT_COLUMNS.values()),
    )


def build_card_profiles(summaries: DataFrame) -> DataFrame:
    """Return months, spend, visits, stores, regions and favourites for each card (``zloyid``)."""
    visit_count = sum(coalesce(name, lit(0)) for name in WEEKDAY_VISIT_COLUMNS.values())
    weekday_totals = array(*map(F.sum, WEEKDAY_VISIT_COLUMNS.values()))
    busiest_weekday = array_position(weekday_totals, array_max(weekday_totals)).cast(
        "int"
    )
    # A card's summaries are spread across partitions, so map-side aggregation would not help.
    by_card = summaries.repartition("card_no").groupBy(col("card_no").alias("zloyid"))
    return by_card.agg(
        bit_count(bit_or("months")).alias("active_months"),
        total().alias("total_rto"),
        F.sum(visit_count).alias("total_traffic"),
        count("*").alias("n_plants"),
        size(collect_set("region_name")).cast("bigint").alias("n_regions"),
        most_frequent("plant", visit_count).alias("most_freq_plant"),
        busiest_weekday.alias("most_freq_weekday"),
    )
