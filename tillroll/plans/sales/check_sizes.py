"""Distribution statistics for check size (the total of a receipt)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, percentile, percentile_approx

from tillroll.functions.chance import seeded_hash
from tillroll.functions.dates import Period, month_start
from tillroll.functions.money import from_cents, safe_divide, to_cents, total
from tillroll.operators.histogram import density_histogram
from tillroll.operators.resampling import POISSON_PMF, compute_resampled_sums
from tillroll.operators.selection import filter_card_receipts, filter_not_null
from tillroll.plans.defaults import HISTOGRAM_BINS, ITERATIONS, LOYALTY_YEAR, SEED
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_tables

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def check_size_histogram(
    spark: SparkSession, source: Source, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute the density histogram of receipt totals for each store format."""
    receipts, stores = read_tables(spark, source, "receipts", "stores")
    return density_histogram(
        receipts.join(stores, "store_id"), ["store_format"], "revenue", bins
    )


def approx_check_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 5000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of receipt totals per store format, region and month.

    Each estimate is an observed value with a rank error of at most about ``n / accuracy``. Tasks
    shuffle bounded-size quantile sketches instead of sorting a region's receipts.
    """
    receipts, stores = read_tables(spark, source, "receipts", "stores")
    percentiles = percentile_approx("revenue", list(QUANTILES.values()), accuracy)
    return (
        filter_not_null(receipts, "txn_date", "revenue")
        .join(stores, "store_id")
        .groupBy("store_format", "region_name", month_start())
        .agg(
            count("*").alias("n"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def avg_check_bootstrap(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    min_cards: int = 30,
    resamples: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the average cardholder check per store format.

    The bounds are ``lo`` and ``hi``. Receipts from the same card are correlated, so resampling is
    clustered by card. Poisson weights let each task resample its own cards independently.
    """
    receipts, stores = read_tables(spark, source, "receipts", "stores")
    card_totals = materialize(
        filter_not_null(filter_card_receipts(receipts, period), "txn_id", "revenue")
        .join(stores, "store_id")
        .groupBy("store_format", "card_no")
        .agg(total().alias("spend"), count("*").alias("checks"))
    )
    resampled = compute_resampled_sums(
        card_totals,
        by=["store_format"],
        values={"spend": to_cents("spend"), "checks": col("checks")},
        key=seeded_hash(seed, "store_format", "card_no"),
        chances=POISSON_PMF,
        replicates=resamples,
    )
    intervals = resampled.groupBy(col("store_format").alias("resampled_format")).agg(
        percentile(from_cents(safe_divide("spend", "checks")), [0.025, 0.975]).alias(
            "interval"
        )
    )
    observed = (
        card_totals.groupBy("store_format")
        .agg(
            count("*").alias("n_cards"),
            safe_divide(F.sum("spend"), F.sum("checks")).alias("avg_check"),
        )
        .filter(col("n_cards") >= min_cards)
    )
    return observed.join(intervals, expr("store_format <=> resampled_format")).select(
        *observed.columns,
        get("interval", 0).alias("lo"),
        get("interval", 1).alias("hi"),
    )
