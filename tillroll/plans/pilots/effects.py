"""Estimate the revenue effect of finished pilots.

A store's change is its revenue per calendar day during the pilot minus its revenue per calendar
day in the preceding study period. Only pilots with non-null dates and ``start_date <= end_date``
are included.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    explode_outer,
    expr,
    lit,
    sequence,
    size,
    sqrt,
    stddev_samp,
    when,
)

from tillroll.functions.chance import seeded_hash
from tillroll.functions.dates import Period
from tillroll.functions.money import from_cents, safe_divide, total, sum_or_zero
from tillroll.functions.vectors import vector_sum
from tillroll.operators.placement import (
    add_join_hint,
    materialize_with_size,
    repartition_across_cores,
)
from tillroll.operators.replicates import explode_arm_assignments
from tillroll.operators.sampling import draw_positions
from tillroll.operators.selection import filter_by_period, filter_not_null
from tillroll.operators.units import Units
from tillroll.plans.defaults import ITERATIONS, SEED
from tillroll.plans.pilots.controls import build_matched_groups, build_pilot_groups
from tillroll.plans.stores.panel import DEFAULT_SCOPE, Scope, load_panel_units
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_tables


def filter_finished_pilots(pilots: DataFrame) -> DataFrame:
    return pilots.filter("start_date <= end_date").select(
        "pilot_id", "start_date", "end_date"
    )


def filter_to_pilot_date_range(
    receipts: DataFrame, pilots: DataFrame, days_before: int = 0
) -> DataFrame:
    """Filter receipts to one date range covering all pilots, which allows predicate pushdown."""
    pre_period_start = date_sub("start_date", days_before)
    min_date, max_date = pilots.agg(F.min(pre_period_start), F.max("end_date")).first()
    return (
        receipts.limit(0)
        if min_date is None
        else filter_by_period(receipts, Period(min_date, max_date))
    )


def pilot_effect(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate each pilot's effect on daily store revenue against matched controls.

    ``effect`` is a difference-in-differences estimate: the test store's change minus its
    control's, averaged over pairs, which cancels shared trends. Unmatched test stores are excluded.
    """
    receipts, pilots, pilot_stores = read_tables(
        spark, source, "receipts", "pilots", "pilot_stores"
    )
    stores = load_panel_units(spark, source, scope)
    pilots = filter_finished_pilots(pilots)
    assignments = explode_arm_assignments(
        build_matched_groups(pilot_stores.join(pilots, "pilot_id", "left_semi"), stores)
    )
    changes = _add_revenue_changes(
        filter_not_null(assignments, "position"), stores, pilots, receipts, scope.period
    )
    signed_change = when(col("arm") == 1, col("change")).otherwise(-col("change"))
    return (
        changes.groupBy("pilot_id", "slot", "scale")
        .agg(
            count("*").alias("n_stores"),
            _to_currency(F.sum(signed_change)).alias("effect"),
        )
        .filter("n_stores = 2")
        .groupBy("pilot_id")
        .agg(
            count("*").alias("n_pairs"),
            avg("effect").alias("effect"),
            (stddev_samp("effect") / sqrt(count("*"))).alias("std_error"),
        )
    )


def pilot_randomization_test(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    draws: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Run a randomization test of each pilot against random store groups of the same size.

    ``observed`` is the test stores' mean change minus that of all other panel stores.
    ``p_value`` is the fraction of random groups whose absolute statistic is at least as large.
    """
    receipts, pilots, pilot_stores = read_tables(
        spark, source, "receipts", "pilots", "pilot_stores"
    )
    stores = load_panel_units(spark, source, scope)
    pilots = filter_finished_pilots(pilots)
    groups = materialize(
        build_pilot_groups(pilot_stores.join(pilots, "pilot_id", "left_semi"), stores)
        .withColumn("n_test", size("members").cast("bigint"))
        .filter("n_test < pool_size")
    )
    all_positions = groups.select(
        "pilot_id", expr("explode(sequence(0, pool_size - 1)) AS position")
    )
    changes, n_bytes = materialize_with_size(
        _add_revenue_changes(all_positions, stores, pilots, receipts, scope.period)
    )
    total_changes = changes.groupBy("pilot_id", "scale").agg(
        F.sum("change").alias("overall")
    )
    changes = add_join_hint(changes.drop("scale"), n_bytes)

    def compute_contrasts(
        trials: DataFrame, positions_col: str, output_col: str
    ) -> DataFrame:
        """Return each trial's statistic times both group sizes, an integer so ties are exact."""
        contrast = stores.count * col("inside") - col("n_test") * col("overall")
        return (
            trials.withColumn("position", explode_outer(positions_col))
            .join(changes, ["pilot_id", "position"])
            .groupBy("pilot_id", "n_test", "draw")
            .agg(F.sum("change").alias("inside"))
            .join(total_changes, "pilot_id")
            .select("pilot_id", "n_test", "scale", contrast.alias(output_col))
        )

    draw_grid = groups.withColumn("draw", explode(sequence(lit(1), lit(draws))))
    trials = draw_positions(
        repartition_across_cores(draw_grid, "draw"),
        size("members"),
        seeded_hash(seed, "pilot_id", "draw"),
    )
    observed_contrasts = compute_contrasts(
        groups.withColumn("draw", lit(0)), "members", "own"
    )
    observed = _to_currency(col("own")) / (
        col("n_test") * (stores.count - col("n_test"))
    )
    return (
        compute_contrasts(trials, "drawn", "by_chance")
        .join(observed_contrasts, ["pilot_id", "n_test", "scale"])
        .groupBy("pilot_id", "n_test", observed.alias("observed"))
        .agg((count_if(F.abs("by_chance") >= F.abs("own")) / draws).alias("p_value"))
    )


def _add_revenue_changes(
    assignments: DataFrame,
    stores: Units,
    pilots: DataFrame,
    receipts: DataFrame,
    pre_period: Period,
) -> DataFrame:
    """Add the store's revenue change to each row, given unique ``pilot_id`` and ``position`` pairs.

    To keep it an integer, ``change`` is in cents multiplied by ``scale``, the product of the two
    period lengths.
    """
    receipts = filter_to_pilot_date_range(receipts, pilots)
    daily_revenue = receipts.groupBy("store_id", "txn_date").agg(
        total().alias("revenue")
    )
    pre_period_cents = vector_sum("series").cast("decimal(22,0)")
    pilot_days = datediff("end_date", "start_date").cast("bigint") + 1
    pilot_revenue = sum_or_zero(
        where=col("txn_date").between(col("start_date"), col("end_date"))
    )
    change = (pilot_revenue * 100).cast("decimal(22,0)") * pre_period.days - col(
        "earlier"
    ) * pilot_days
    return (
        stores.attach(
            assignments, "position", store_id="unit", earlier=pre_period_cents
        )
        .join(pilots, "pilot_id")
        .join(daily_revenue, "store_id", "left")
        .groupBy(*assignments.columns, "earlier", "start_date", "end_date")
        .agg(change.alias("change"))
        .select(
            *assignments.columns,
            "change",
            (pilot_days * pre_period.days).alias("scale"),
        )
    )


def _to_currency(change: Column) -> Column:
    return from_cents(safe_divide(change, "scale"))
