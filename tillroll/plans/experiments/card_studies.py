"""Card-level experiments: A/A tests, arm assignment and variance reduction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regr_slope,
    sqrt,
    struct,
    when,
)

from tillroll.functions.chance import seeded_hash
from tillroll.functions.dates import Period
from tillroll.functions.money import safe_divide, to_cents, sum_or_zero
from tillroll.operators.frequency import count_visits, most_frequent
from tillroll.operators.replicates import ReplicateDesign
from tillroll.operators.resampling import BERNOULLI_PMF, compute_resampled_sums
from tillroll.operators.sampling import sample_per_group, assign_stratified_arms
from tillroll.operators.selection import filter_card_receipts, filter_not_null
from tillroll.plans.customers.loyalty import load_loyal_card_units
from tillroll.plans.defaults import (
    DEFAULT_DESIGN,
    ITERATIONS,
    LOYALTY_FORMAT,
    LOYALTY_YEAR,
    SEED,
    STUDY_PERIOD,
)
from tillroll.plans.experiments.store_studies import compute_replicate_differences
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_table


def customer_aa_study(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    store_format: str = LOYALTY_FORMAT,
    design: ReplicateDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Run the A/A study with loyal cards as units, matched on their monthly spend.

    Returns one row per replicate, with both groups and their difference in mean monthly spend. The
    neighbour search runs only for sampled cards, so matching stays exact for any number of cards.
    """
    cards = load_loyal_card_units(spark, source, period, store_format)
    differences = compute_replicate_differences(cards, design)
    return differences.select("method", "k", "iteration", "group1", "group2", "diff")


def aa_false_positive_rate(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = STUDY_PERIOD,
    splits: int = ITERATIONS,
    critical_value: float = 1.96,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the false positive rate of a two-sample z-test over random 50/50 splits of cards.

    The rate should be near 5% for both spend and visits. If it is not, a few extreme outlier cards
    make the test unreliable for that metric.
    """
    cards = materialize(
        filter_card_receipts(read_table(spark, source, "receipts"), period)
        .groupBy("card_no")
        .agg(
            to_cents(sum_or_zero()).alias("spend"),
            count("*").cast("double").alias("visits"),
        )
    )
    metrics = ("spend", "visits")
    global_stats = cards.agg(
        count("*").alias("n"), *(F.round(avg(name)).alias(name) for name in metrics)
    ).first()

    # Centre on the mean before squaring to avoid catastrophic cancellation in the variance.
    values = {"n": lit(1.0)}
    for name in metrics:
        centred = col(name) - (global_stats[name] or 0.0)
        values |= {name: centred, f"{name}_squared": centred * centred}
    total_sums = cards.agg(
        struct(*(F.sum(value).alias(name) for name, value in values.items()))
    )
    first_arm_sums = compute_resampled_sums(
        cards, [], values, seeded_hash(seed, "card_no"), BERNOULLI_PMF, splits
    )
    rates = [
        (count_if(_is_significant(name, critical_value)) / splits).alias(name)
        for name in metrics
    ]
    return (
        first_arm_sums.withColumn("both", total_sums.scalar())
        .agg(*rates)
        .unpivot([], list(metrics), "metric", "positive_rate")
        .select(
            "metric",
            lit(global_stats.n).cast("bigint").alias("n_cards"),
            "positive_rate",
        )
    )


def stratified_customer_split(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign all cards to two balanced arms, stratified by favourite store."""
    receipts = filter_card_receipts(read_table(spark, source, "receipts"), period)
    cards = (
        count_visits(
            filter_not_null(receipts, "txn_id", "store_id"), "card_no", "store_id"
        )
        .groupBy("card_no")
        .agg(most_frequent("store_id", "visit_cnt").alias("stratum"))
    )
    return assign_stratified_arms(cards, "card_no", "stratum", seed)


def customer_sample_per_store(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    size: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to ``size`` distinct cards from each store's ``n_cards`` customers.

    Sampling is uniform over customers, regardless of visit frequency.
    """
    receipts = filter_not_null(
        filter_card_receipts(read_table(spark, source, "receipts"), period), "store_id"
    )
    return sample_per_group(receipts, "store_id", "card_no", size, seed).select(
        "store_id", "slot", "card_no", col("frame_size").alias("n_cards")
    )


def customer_variance_reduction(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = STUDY_PERIOD,
    days_before: int = 70,
    max_receipts: int = 70,
) -> DataFrame:
    """Apply CUPED to each card's spend, using its pre-period spend as the covariate.

    ``adjusted`` has the same mean as ``spend`` but lower variance, so an experiment on it needs
    fewer cards. A card must have 1 to ``max_receipts`` receipts in the ``days_before`` days before
    the period; cards with more are assumed to be shared by many people and are excluded.
    """
    pre_period = Period.before(period.first, days_before)
    cards = materialize(
        filter_card_receipts(
            read_table(spark, source, "receipts"), Period(pre_period.first, period.last)
        )
        .groupBy("card_no")
        .agg(
            count_if(pre_period.holds()).alias("n_before"),
            sum_or_zero(where=pre_period.holds()).alias("pre_spend"),
            sum_or_zero(where=period.holds()).alias("spend"),
        )
        .filter(col("n_before").between(1, max_receipts))
    )
    has_variance = F.min("pre_spend") < F.max("pre_spend")
    theta, mean_pre_spend = cards.agg(
        coalesce(when(has_variance, regr_slope("spend", "pre_spend")), lit(0.0)),
        coalesce(safe_divide(F.sum("pre_spend"), count("*")), lit(0.0)),
    ).first()
    adjusted = col("spend") - theta * (col("pre_spend") - mean_pre_spend)
    return cards.select(
        "card_no",
        "pre_spend",
        "spend",
        lit(theta).alias("theta"),
        adjusted.alias("adjusted"),
    )


def _is_significant(metric: str, critical_value: float) -> Column:
    """Evaluate the z-test for one split from its first arm's sums and the totals in ``both``."""
    sum_cols = ("n", metric, f"{metric}_squared")
    first_arm = [col(name) for name in sum_cols]
    second_arm = [col("both")[name] - col(name) for name in sum_cols]
    means, mean_variances = [], []
    for n, sum_values, sum_squares in (first_arm, second_arm):
        means.append(safe_divide(sum_values, n))
        mean_variances.append(
            safe_divide(sum_squares - sum_values * means[-1], n * (n - 1))
        )
    return F.abs(means[0] - means[1]) > critical_value * sqrt(
        mean_variances[0] + mean_variances[1]
    )
