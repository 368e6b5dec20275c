"""Promotion analysis for keyword products: trial and repeat purchases, and sales uplift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    lit,
    lower,
    sort_array,
    sqrt,
    struct,
    transform,
    trim,
    when,
)

from tillroll.functions.dates import Period, week_start
from tillroll.functions.money import line_margin, safe_divide, share
from tillroll.functions.retail import contains_keyword
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import (
    filter_card_receipts,
    filter_not_null,
    filter_products_by_keyword,
)
from tillroll.plans.defaults import REPORT_KEYWORD, REPORT_PERIOD
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_tables

# A promotion affects keyword products and competing ("rival") products in their level-2 categories.
PROMOTION_METRICS = [
    f"{group}_{measure}"
    for group in ("keyword", "rival")
    for measure in ("revenue", "margin")
]


def keyword_trial_and_repeat(
    spark: SparkSession,
    source: Source,
    *,
    keyword: str = REPORT_KEYWORD,
    repeat_days: int = 28,
) -> DataFrame:
    """Count total, new and repeat buyers of keyword products per week.

    ``n_new`` counts cards whose first purchase falls in the week, and ``n_repeated`` counts those
    new cards that bought again on a later day within ``repeat_days``.
    """
    lines, receipts, products = read_tables(
        spark, source, "receipt_lines", "receipts", "products"
    )
    keyword_receipts = prepare_lookup_table(
        filter_not_null(lines, "txn_id")
        .join(filter_products_by_keyword(products, keyword), "product_id", "left_semi")
        .select("txn_id")
        .distinct()
    )
    # Collecting distinct dates bounds the array size, however many receipts a card has.
    buyers = (
        filter_card_receipts(receipts)
        .join(keyword_receipts, "txn_id", "left_semi")
        .groupBy("card_no")
        .agg(sort_array(collect_set("txn_date")).alias("days"))
    )
    first_date = get("days", 0)
    second_date = get("days", 1)
    is_new = week_start(first_date) == col("week_start")
    weeks = array_distinct(transform("days", week_start))
    return (
        buyers.withColumn("week_start", explode(weeks))
        .groupBy("week_start")
        .agg(
            count("*").alias("n_buyers"),
            count_if(is_new).alias("n_new"),
            count_if(is_new & (datediff(second_date, first_date) <= repeat_days)).alias(
                "n_repeated"
            ),
        )
    )


def keyword_promotion_uplift(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
    control_formats: Sequence[str] = (),
    baseline_days: int = 182,
    run_up_days: int = 14,
) -> DataFrame:
    """Estimate promotion uplift for keyword products per store format, net of cannibalization.

    Keyword products cannibalize competing products in the same level-2 categories. The
    counterfactual assumes both groups keep their baseline ratio to the revenue of all other
    categories, which controls for changes in stores, footfall and general prices. The baseline
    ends ``run_up_days`` before the period, since displays tend to go up early. Product-specific
    seasonality counts as uplift unless ``control_formats`` lists formats without the promotion.
    Expected sales are then adjusted by the drift in those formats, separately for each group.

    For both revenue and margin, ``extra`` is the keyword products' gain over the expected value,
    ``displaced`` is the competing products' shortfall, and ``net`` is ``extra`` minus
    ``displaced``. Standard errors are estimated from daily variation. Every format with sales gets
    a row; estimates are null if either period has no revenue in other categories to compare with.
    """
    lines, stores, products = read_tables(
        spark, source, "receipt_lines", "stores", "products"
    )
    baseline = Period.before(period.first - timedelta(days=run_up_days), baseline_days)
    lines = lines.filter(baseline.holds() | period.holds()).join(stores, "store_id")
    daily_sales = materialize(
        _aggregate_daily_sales(lines, products, keyword).withColumn(
            "during", period.holds()
        )
    )
    format_ratios = _compute_sales_ratios(daily_sales, "store_format")

    drift = dict.fromkeys(PROMOTION_METRICS, 1.0)
    drift_variance = dict.fromkeys(PROMOTION_METRICS, 0.0)
    control_sales = daily_sales.filter(col("store_format").isin(list(control_formats)))
    if (
        control_formats
        and (control := _compute_sales_ratios(control_sales).first()).now
        and control.before
    ):
        for metric in (
            metric
            for metric in PROMOTION_METRICS
            if control.now[metric].rate and control.before[metric].rate
        ):
            ratios = control.now[metric], control.before[metric]
            drift[metric] = ratios[0].rate / ratios[1].rate
            drift_variance[metric] = sum((r.variance or 0) / r.rate**2 for r in ratios)

    def uplift(metric: str) -> Column:
        expected_rate = drift[metric] * col(f"before.{metric}.rate")
        return col("now.other_revenue") * (col(f"now.{metric}.rate") - expected_rate)

    def uplift_variance(metric: str) -> Column:
        before = col(f"before.{metric}")
        expected_rate_variance = drift[metric] ** 2 * (
            before.variance + drift_variance[metric] * before.rate**2
        )
        return col("now.other_revenue") ** 2 * (
            col(f"now.{metric}.variance") + expected_rate_variance
        )

    effects = {}
    for measure in ("revenue", "margin"):
        keyword_metric = f"keyword_{measure}"
        rival_metric = f"rival_{measure}"
        effects |= {
            f"extra_{measure}": uplift(keyword_metric),
            f"extra_{measure}_error": sqrt(uplift_variance(keyword_metric)),
            f"displaced_{measure}": -uplift(rival_metric),
            f"net_{measure}": uplift(keyword_metric) + uplift(rival_metric),
            f"net_{measure}_error": sqrt(
                uplift_variance(keyword_metric) + uplift_variance(rival_metric)
            ),
        }
    return format_ratios.select(
        "store_format", *(effect.alias(name) for name, effect in effects.items())
    )


def _aggregate_daily_sales(
    lines: DataFrame, products: DataFrame, keyword: str
) -> DataFrame:
    """Sum ``PROMOTION_METRICS`` and ``other_revenue`` per store format and day, as doubles."""
    category_window = Window.partitionBy(lower(trim("category_l2")))
    group = when(contains_keyword(keyword), "keyword")
    group = group.when(
        bool_or(contains_keyword(keyword)).over(category_window), "rival"
    ).otherwise("other")
    measures = {"revenue": col("revenue"), "margin": line_margin()}

    def sum_metric(metric: str) -> Column:
        group_name, measure = metric.split("_")
        metric_sum = F.sum(when(col("group") == group_name, measures[measure]))
        return coalesce(metric_sum.cast("double"), lit(0.0)).alias(metric)

    return (
        lines.join(
            prepare_lookup_table(products.select("product_id", group.alias("group"))),
            "product_id",
        )
        .groupBy("store_format", "txn_date")
        .agg(*map(sum_metric, [*PROMOTION_METRICS, "other_revenue"]))
    )


def _compute_sales_ratios(daily_sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ratio of each of ``PROMOTION_METRICS`` to other revenue, with its variance.

    The ``now`` struct covers the promotion period and ``before`` covers the baseline.
    """
    other_revenue = col("other_revenue")
    n_days = count("*")

    def estimate_ratio(metric: str) -> Column:
        rate = share(F.sum(metric), F.sum(other_revenue))
        value = col(metric)
        residual_sum_squares = (
            F.sum(value**2)
            - 2 * rate * F.sum(value * other_revenue)
            + rate**2 * F.sum(other_revenue**2)
        )
        variance = safe_divide(
            F.abs(residual_sum_squares) * n_days,
            (n_days - 1) * F.sum(other_revenue) ** 2,
        )
        return struct(rate.alias("rate"), variance.alias("variance")).alias(metric)

    stats = struct(
        F.sum(other_revenue).alias("other_revenue"),
        *map(estimate_ratio, PROMOTION_METRICS),
    )
    now, before = (
        F.max(when(col("during") == is_promotion, col("span")))
        for is_promotion in (True, False)
    )
    period_stats = daily_sales.groupBy(*group_cols, "during").agg(stats.alias("span"))
    return period_stats.groupBy(*group_cols).agg(
        now.alias("now"), before.alias("before")
    )
