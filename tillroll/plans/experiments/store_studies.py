"""A/A studies of store groups: measure the difference between two untreated groups.

This baseline noise is what a real effect must exceed. It decreases with group size, and decreases
further when the second group is matched to the first instead of sampled at random. Given the same
design and input tables, all jobs in this module use the same replicates.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    percentile,
    sqrt,
    stddev_samp,
)

from tillroll.functions.dates import Period
from tillroll.functions.money import from_cents, share
from tillroll.functions.vectors import vector_sum
from tillroll.operators.histogram import density_histogram
from tillroll.operators.matching import explode_matched_pairs
from tillroll.operators.replicates import (
    ReplicateDesign,
    compare_groups,
    draw_groups,
    draw_replicates,
    draw_nearest_replicates,
    draw_random_replicates,
    explode_arm_assignments,
    summarise_differences,
)
from tillroll.operators.units import Units, index_units
from tillroll.plans.defaults import (
    DEFAULT_DESIGN,
    GROUP_SIZES,
    HISTOGRAM_BINS,
    STUDY_PERIOD,
)
from tillroll.plans.stores.panel import (
    AREA_KEY,
    DEFAULT_SCOPE,
    Scope,
    load_area_series,
    load_panel_units,
    load_series_in_scope,
)
from tillroll.sources.scratch import (
    materialize,
    materialize_with_metric,
    resolve_output_dir,
)
from tillroll.sources.sinks import write_table
from tillroll.sources.warehouse import Source

log = logging.getLogger(__name__)

# Effect size, in standard deviations, needed for 80% power in a two-sided test at the 5% level.
MDE_MULTIPLIER = 2.8


def compute_replicate_differences(units: Units, design: ReplicateDesign) -> DataFrame:
    """Return each replicate with its two groups and their ``diff``, in currency per period."""
    comparisons = compare_groups(draw_replicates(units, design), units, diff="series")
    return comparisons.withColumn("diff", from_cents("diff")).drop("diff_level")


def store_aa_study(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
    bins: int = HISTOGRAM_BINS,
    output: str | None = None,
) -> DataFrame:
    """Run the A/A study from raw receipts, write the results and return the summary.

    For each method and group size ``k``, ``mean`` and ``std`` describe the difference in mean
    weekly revenue between the two groups. Three tables are overwritten under ``output``:
    ``summary``, ``histogram``, and ``left_out``, which lists stores that traded every week but
    have a week with null revenue. Group sizes too large for the panel are logged and skipped.
    """
    output_dir = resolve_output_dir(spark, output, "store_aa_study")

    def write_output(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{output_dir}/{name}", "store_aa_study", files=1)

    incomplete_count = count_if(~col("complete"))
    series, n_excluded = materialize_with_metric(
        load_series_in_scope(spark, source, scope), incomplete_count
    )
    stores = index_units(series.filter("complete"), "store_id")
    for size in design.sizes_beyond(stores.count):
        log.warning(
            "skipping size %d: two groups do not fit into %d stores", size, stores.count
        )
    null_weeks = F.filter("weeks", lambda _, i: get("series", i).isNull()).alias(
        "null_weeks"
    )
    write_output(
        series.filter("NOT complete").select("store_id", null_weeks), "left_out"
    )
    if n_excluded:
        log.warning(
            "%d stores are left out for a null week, see %s/left_out",
            n_excluded,
            output_dir,
        )

    differences = materialize(
        compute_replicate_differences(stores, design).drop("group1", "group2")
    )
    write_output(_build_histogram(differences, bins), "histogram")
    return write_output(_build_summary(differences), "summary")


def aa_summary(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Compute the A/A study summary without writing any output tables."""
    return _build_summary(
        compute_replicate_differences(load_panel_units(spark, source, scope), design)
    )


def export_aa_summary(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
    output: str | None = None,
) -> DataFrame:
    """Write the A/A study summary as a single JSON Lines file for use outside Spark."""
    summary = aa_summary(spark, source, scope=scope, design=design)
    return write_table(summary, output, "export_aa_summary", 1, "json")


def aa_study_by_area(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = STUDY_PERIOD,
    design: ReplicateDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Run the A/A study for every store format and administrative area in one pass."""
    stores = index_units(
        load_area_series(spark, source, period), "store_id", by=AREA_KEY
    )
    return _build_summary(compute_replicate_differences(stores, design), AREA_KEY)


def aa_replicate_differences(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Return each replicate with its two groups and their difference in mean weekly revenue."""
    differences = compute_replicate_differences(
        load_panel_units(spark, source, scope), design
    )
    return differences.select("method", "k", "iteration", "group1", "group2", "diff")


def aa_difference_histogram(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return the density histogram of the A/A differences for each method and group size."""
    return _build_histogram(
        aa_replicate_differences(spark, source, scope=scope, design=design), bins
    )


def aa_holdout_study(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
    fit_weeks: int = 5,
) -> DataFrame:
    """Match on the first ``fit_weeks`` weeks, then compare groups in the fit and holdout periods.

    Matched groups are close by construction in the fit period (``diff_fit``). ``diff_holdout``
    shows how well the match would hold out of sample, as in a real experiment.
    """
    fit, holdout = _split_fit_holdout(scope, fit_weeks)
    stores = load_panel_units(spark, source, scope)
    replicates = draw_nearest_replicates(stores.seen_as(fit), design)
    return compare_groups(replicates, stores, fit=fit, holdout=holdout).select(
        "k",
        "iteration",
        "group1",
        "group2",
        from_cents("fit").alias("diff_fit"),
        from_cents("holdout").alias("diff_holdout"),
    )


def aa_power_curve(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
    fit_weeks: int = 5,
    lifts: Sequence[float] = (0.0, 0.02, 0.05, 0.1, 0.2),
    significance: float = 0.05,
) -> DataFrame:
    """Estimate the power to detect each relative revenue lift, per method and group size.

    Groups are formed on the first ``fit_weeks`` weeks and compared on the rest, as in a real
    experiment. ``threshold`` is the critical value: the ``1 - significance`` quantile of the
    absolute difference in untreated replicates. ``power`` is the fraction of replicates that
    exceed it once the lift is applied to the first group's revenue. ``effect`` is the mean
    revenue that the lift adds per store and week.
    """
    fit, holdout = _split_fit_holdout(scope, fit_weeks)
    stores = load_panel_units(spark, source, scope)
    method_size_window = Window.partitionBy("method", "k")
    is_detected = F.abs(col("diff") + col("effect")) > col("threshold")
    return (
        compare_groups(
            draw_replicates(stores.seen_as(fit), design), stores, diff=holdout
        )
        .withColumn("diff", from_cents("diff"))
        .withColumn(
            "threshold",
            percentile(F.abs("diff"), 1 - significance).over(method_size_window),
        )
        .withColumn("lift", explode(lit(sorted(set(map(float, lifts))))))
        .withColumn("effect", col("lift") * from_cents("diff_level"))
        .groupBy("method", "k", "lift")
        .agg(
            avg("effect").alias("effect"),
            F.max("threshold").alias("threshold"),
            avg(is_detected.cast("int")).alias("power"),
        )
    )


def store_samples(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Sample ``k`` distinct panel stores per replicate, the input groups for matching."""
    stores = load_panel_units(spark, source, scope)
    samples = draw_groups(stores, design, "nearest").withColumn(
        "position", explode("members")
    )
    return stores.attach(samples, "position", store_id="unit").select(
        "k", "iteration", "store_id"
    )


def random_store_groups(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Sample two disjoint random groups of ``k`` panel stores per replicate.

    ``arm`` identifies the group, and ``slot`` numbers its stores in ascending id order.
    """
    stores = load_panel_units(spark, source, scope)
    assignments = stores.attach(
        explode_arm_assignments(draw_random_replicates(stores, design)),
        "position",
        store_id="unit",
    )
    return assignments.select("k", "iteration", "arm", "slot", "store_id")


def nearest_store_groups(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    design: ReplicateDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Sample ``k`` panel stores per replicate and match each to its nearest control.

    Matching is greedy and without replacement, in ``slot`` order (ascending store id). Sampled
    stores are not eligible as controls.
    """
    stores = load_panel_units(spark, source, scope)
    return explode_matched_pairs(
        draw_nearest_replicates(stores, design), stores
    ).select(
        "k",
        "iteration",
        "slot",
        col("unit").alias("store_id"),
        col("control").alias("control_id"),
        from_cents("distance").alias("distance"),
    )


def minimum_detectable_effect(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = STUDY_PERIOD,
    sizes: Sequence[int] = GROUP_SIZES,
) -> DataFrame:
    """Compute the minimum detectable effect on weekly revenue for random groups of each size.

    Per format and area, ``std_diff`` is the exact standard deviation of the difference between
    two random groups, so no replicates are needed. ``mde_share`` is ``mde`` as a fraction of mean
    weekly revenue.
    """
    mean_weekly_revenue = from_cents(vector_sum("series")) / F.size("series")
    return (
        load_area_series(spark, source, period)
        .groupBy(*AREA_KEY)
        .agg(
            count("*").alias("n_stores"),
            avg(mean_weekly_revenue).alias("mean_level"),
            stddev_samp(mean_weekly_revenue).alias("scatter"),
        )
        .withColumn("k", explode(lit(sorted(set(sizes)))))
        .filter(2 * col("k") <= col("n_stores"))
        .withColumn("std_diff", col("scatter") * sqrt(2 / col("k")))
        .withColumn("mde", MDE_MULTIPLIER * col("std_diff"))
        .withColumn("mde_share", share("mde", "mean_level"))
        .select(
            *AREA_KEY, "k", "n_stores", "mean_level", "std_diff", "mde", "mde_share"
        )
    )


def _split_fit_holdout(scope: Scope, fit_weeks: int) -> tuple[Column, Column]:
    if not 0 < fit_weeks < scope.n_weeks:
        raise ValueError(
            f"fit_weeks must leave some of the {scope.n_weeks} weeks on each side"
        )
    return F.slice("series", 1, fit_weeks), F.slice(
        "series", fit_weeks + 1, scope.n_weeks
    )


def _build_histogram(differences: DataFrame, bins: int) -> DataFrame:
    """Build the histogram of differences per method and group size.

    ``short_series`` is safe because each series has one value per iteration, regardless of the
    size of the input tables.
    """
    return density_histogram(
        differences, ["method", "k"], "diff", bins, short_series=True
    )


def _build_summary(differences: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    with_store_count = differences.withColumnRenamed("pool_size", "n_stores")
    return summarise_differences(with_store_count, [*by, "method", "k", "n_stores"])
