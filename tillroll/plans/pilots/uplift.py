"""Estimate customer-level uplift for finished pilots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    covar_pop,
    covar_samp,
    date_sub,
    exists,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    sqrt,
    struct,
    var_pop,
    var_samp,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.money import share, total, sum_or_zero
from tillroll.operators.frequency import most_frequent
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import filter_card_receipts, filter_not_null
from tillroll.plans.pilots.effects import (
    filter_to_pilot_date_range,
    filter_finished_pilots,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_tables

_DATE_COLUMNS = ("start_date", "end_date")
_ONE_CENT = 0.01
MIN_CONTROLS = 10


def pilot_customer_uplift(
    spark: SparkSession, source: Source, *, days_before: int = 70
) -> DataFrame:
    """Estimate the spend uplift for each card assigned to a finished pilot's stores.

    Each card is assigned to its most visited store in the ``days_before`` days before the start,
    and banded by its total visits in that pre-period (1, 2-3, 4-7 and so on). ``expected_spend``
    is the counterfactual spend, predicted by a linear regression on pre-period spend. The model
    is fitted on control cards: those in the same band whose store had no overlapping pilot. Bands
    with fewer than ten control cards get no estimate.

    A single card's residual is mostly noise, so ``uplift`` applies the band's relative lift to the
    card's expected spend, and ``uplift_error`` is the standard error before shrinkage. Uplifts are
    shrunk towards 0, and are exactly 0 when sampling noise alone explains a pilot's band lifts.
    Prioritise a rollout where uplift is highest and well above its standard error.
    """
    receipts, all_pilots, pilot_stores = read_tables(
        spark, source, "receipts", "pilots", "pilot_stores"
    )
    pilots = filter_finished_pilots(all_pilots)
    receipts = filter_not_null(
        filter_card_receipts(filter_to_pilot_date_range(receipts, pilots, days_before)),
        "store_id",
    )
    cards = materialize(
        _compute_pre_post_spend(
            receipts, pilots.select(*_DATE_COLUMNS).distinct(), days_before
        )
    )
    test_stores = prepare_lookup_table(pilot_stores.distinct().join(pilots, "pilot_id"))
    treated = cards.join(test_stores, [*_DATE_COLUMNS, "store_id"])
    controls = _filter_uncontaminated_cards(
        cards, pilot_stores.join(all_pilots, "pilot_id"), days_before
    )

    models = prepare_lookup_table(_shrink_lifts(_fit_band_models(controls, treated)))
    expected_spend = greatest(lit(0.0), col("base") + col("slope") * col("pre_spend"))
    expected_spend = when(col("base").isNotNull(), expected_spend)
    return treated.join(models, ["pilot_id", "band"], "left").select(
        "pilot_id",
        "card_no",
        "store_id",
        "band",
        "pre_spend",
        "spend",
        expected_spend.alias("expected_spend"),
        (expected_spend * col("lift")).alias("uplift"),
        (expected_spend * sqrt("variance")).alias("uplift_error"),
    )


def _compute_pre_post_spend(
    receipts: DataFrame, periods: DataFrame, days_before: int
) -> DataFrame:
    """Compute each card's home store, visit band, and spend before and during each pilot period.

    Cards with no pre-period visits are dropped.
    """
    pre_period_start = date_sub("start_date", days_before)
    months = sequence(
        month_start(pre_period_start), "end_date", expr("INTERVAL 1 MONTH")
    )
    is_pre_period = col("txn_date") < col("start_date")
    visit_band = length(F.bin(F.sum("visits")))
    return (
        receipts.select("*", month_start())
        .join(
            prepare_lookup_table(periods.withColumn("month", explode(months))), "month"
        )
        .filter(col("txn_date").between(pre_period_start, col("end_date")))
        .groupBy(*_DATE_COLUMNS, "card_no", "store_id")
        .agg(
            F.sum(when(is_pre_period, 1)).alias("visits"),
            sum_or_zero(where=is_pre_period).alias("pre_spend"),
            sum_or_zero(where=~is_pre_period).alias("spend"),
        )
        .groupBy(*_DATE_COLUMNS, "card_no")
        .agg(
            most_frequent("store_id", "visits").alias("store_id"),
            visit_band.alias("band"),
            total("pre_spend").alias("pre_spend"),
            total("spend").alias("spend"),
        )
        .filter(col("band").isNotNull())
    )


def _filter_uncontaminated_cards(
    cards: DataFrame, store_pilots: DataFrame, days_before: int
) -> DataFrame:
    """Keep cards whose store had no pilot, finished or not, in the pre-period or pilot period."""
    effective_end_date = coalesce("end_date", lit("9999-12-31").cast("date"))
    date_range = struct(
        col("start_date").alias("first"), effective_end_date.alias("last")
    )
    by_store = store_pilots.filter(col("start_date") <= effective_end_date).groupBy(
        "store_id"
    )
    store_periods = prepare_lookup_table(
        by_store.agg(collect_set(date_range).alias("runs"))
    )
    pre_period_start = date_sub("start_date", days_before)
    end_date = col("end_date")
    has_overlap = exists(
        "runs",
        lambda period: (period["first"] <= end_date)
        & (pre_period_start <= period["last"]),
    )
    return cards.join(store_periods, "store_id", "left").filter(
        ~coalesce(has_overlap, lit(False))
    )


def _fit_band_models(controls: DataFrame, treated: DataFrame) -> DataFrame:
    """Return per pilot and band the control regression, relative ``lift`` and its ``variance``."""
    x, y = (col(name).cast("double") for name in ("pre_spend", "spend"))
    has_variance = var_pop(x) > _ONE_CENT**2
    slope = when(has_variance, covar_pop(x, y) / var_pop(x)).otherwise(0.0)
    regressions = controls.groupBy(*_DATE_COLUMNS, "band").agg(
        count("*").alias("n_controls"),
        (avg(y) - slope * avg(x)).alias("base"),
        slope.alias("slope"),
        (var_samp(y) - slope * covar_samp(x, y)).alias("scatter"),
    )
    regressions = regressions.filter(col("n_controls") >= MIN_CONTROLS)

    fitted = col("base") + col("slope") * x
    residual_variance = greatest("scatter", var_samp(y - fitted), lit(_ONE_CENT**2))
    variance = residual_variance * (1 / count("*") + 1 / col("n_controls"))
    return (
        treated.join(prepare_lookup_table(regressions), [*_DATE_COLUMNS, "band"])
        .groupBy("pilot_id", "band", "base", "slope", "scatter", "n_controls")
        .agg(
            share(avg(y - fitted), avg(fitted)).alias("lift"),
            share(variance, avg(fitted) * F.abs(avg(fitted))).alias("variance"),
        )
    )


def _shrink_lifts(models: DataFrame) -> DataFrame:
    """Shrink each lift towards 0 by the ratio of signal variance to total variance.

    The variance of each pilot's true lifts is estimated by the method of moments, following
    DerSimonian and Laird (1986).
    """
    pilot_window = Window.partitionBy("pilot_id")
    noise_var = col("variance")
    excess_var = F.sum(col("lift") ** 2 / noise_var - 1).over(pilot_window) / F.sum(
        1 / noise_var
    ).over(pilot_window)
    signal_var = greatest(excess_var, lit(0.0))
    return models.withColumn(
        "lift", col("lift") * signal_var / (signal_var + noise_var)
    )
