"""Churn (lapse) prediction for active loyalty cards."""

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_and,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from tillroll.functions.dates import Period, shift_month
from tillroll.functions.vectors import dot
from tillroll.operators.selection import filter_card_receipts
from tillroll.plans.defaults import LOYALTY_YEAR
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_table

# Lookback windows for counting shopping days before the prediction date.
LOOKBACK_DAYS = (30, 91, 182, 273)


def customer_lapse_prediction(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = LOYALTY_YEAR.day_after,
    months: int = 3,
) -> DataFrame:
    """Predict which cards active in the last quarter will make no purchase in the next one.

    A logistic regression is trained on features as of the start of the last quarter, labelled by
    whether the card lapsed during it. It then scores the features at ``as_of``, which must be the
    first day of a month. Later receipts never leak into ``probability``; they only determine
    ``lapsed``, the observed outcome.
    """
    if as_of.day != 1:
        raise ValueError(f"as_of must be the first day of a month, not {as_of}")
    train_cutoff = shift_month(as_of, -months)
    input_period = Period(
        train_cutoff - timedelta(days=max(LOOKBACK_DAYS)), shift_month(as_of, months)
    )
    shopping_days = (
        filter_card_receipts(read_table(spark, source, "receipts"), input_period)
        .select("card_no", "txn_date")
        .distinct()
    )
    features_df = materialize(
        _build_lapse_features(shopping_days, [train_cutoff, as_of], months)
    )
    probability = _fit_lapse_model(features_df.filter(col("origin") == train_cutoff))
    return features_df.filter(col("origin") == as_of).select(
        "card_no", "recency_days", "lapsed", probability.alias("probability")
    )


def _build_lapse_features(
    shopping_days: DataFrame, cutoffs: list[date], months: int
) -> DataFrame:
    """Build ``features`` and the ``lapsed`` label for recently active cards at each cutoff."""
    txn_date = col("txn_date")
    cutoff = col("origin")
    age_days = datediff(cutoff, txn_date)
    lookback_age = when(age_days.between(1, max(LOOKBACK_DAYS)), age_days)
    count_cols = {lookback: f"days_in_{lookback}" for lookback in LOOKBACK_DAYS}
    cards = (
        shopping_days.withColumn("origin", explode(lit(cutoffs)))
        .groupBy("card_no", "origin")
        .agg(
            F.min(lookback_age).alias("recency_days"),
            F.max(lookback_age).alias("tenure_days"),
            *(
                count_if(lookback_age <= lookback).alias(name)
                for lookback, name in count_cols.items()
            ),
            bool_and(
                (txn_date < cutoff) | (txn_date >= add_months(cutoff, months))
            ).alias("lapsed"),
        )
        .filter(date_sub(cutoff, "recency_days") >= add_months(cutoff, -months))
    )
    # Inactivity is a stronger signal for frequent shoppers. The prior is one visit per month.
    visit_rate = col(count_cols[max(count_cols)]) / (
        col("tenure_days") - col("recency_days") + 30
    )
    missed_visits = visit_rate * col("recency_days")
    features = [
        log1p(name) for name in ("recency_days", "tenure_days", *count_cols.values())
    ]
    return cards.withColumn("features", array(*features, log1p(missed_visits)))


def _fit_lapse_model(train_df: DataFrame) -> Column:
    """Fit the model and return the lapse probability as an expression over ``features``."""
    n_cards, n_lapsed = train_df.agg(count("*"), count_if("lapsed")).first()
    if n_lapsed in (0, n_cards):
        return lit((n_lapsed + 1) / (n_cards + 2))
    model = GeneralizedLinearRegression(
        family="binomial", regParam=1 / n_cards, tol=1e-4
    ).fit(
        train_df.select(
            array_to_vector("features").alias("features"),
            col("lapsed").cast("double").alias("label"),
        )
    )
    # Round away floating-point noise that varies with task completion order.
    weights = [round(float(weight), 6) for weight in model.coefficients]
    log_odds = round(model.intercept, 6) + dot("features", lit(weights))
    return 1 / (1 + exp(-log_odds))
