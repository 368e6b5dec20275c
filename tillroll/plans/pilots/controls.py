"""Select controls for each pilot's test stores and check their pre-period balance.

A pilot's test stores are the distinct panel stores listed for it, and its control pool is the rest
of the panel. Pilots are processed independently. Pool totals are computed as panel totals minus
test store totals, so only jobs that list the full pool need a row per pilot and store.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from tillroll.functions.money import from_cents, safe_divide
from tillroll.operators.matching import match_nearest, explode_matched_pairs
from tillroll.operators.mixing import fit_convex_weights
from tillroll.operators.placement import prepare_lookup_table, repartition_across_cores
from tillroll.operators.replicates import explode_arm_assignments
from tillroll.operators.selection import filter_card_receipts, filter_not_null
from tillroll.operators.units import Units, index_units
from tillroll.plans.stores.panel import (
    DEFAULT_SCOPE,
    Scope,
    load_panel_series,
    load_panel_units,
    store_week_panel,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.warehouse import Source, read_table, read_tables


def build_pilot_groups(pilot_stores: DataFrame, stores: Units) -> DataFrame:
    """Return one row per pilot that has panel stores, with their sorted positions in ``members``."""
    return (
        pilot_stores.join(
            stores.table.withColumnRenamed("unit", "store_id"), "store_id"
        )
        .groupBy("pilot_id", "pool", "pool_size")
        .agg(sort_array(collect_set("position")).alias("members"))
    )


def build_matched_groups(pilot_stores: DataFrame, stores: Units) -> DataFrame:
    """Return the output of ``build_pilot_groups`` with greedily matched ``controls`` added."""
    groups = materialize(build_pilot_groups(pilot_stores, stores))
    max_group_size = groups.agg(F.max(size("members"))).first()[0]
    return match_nearest(groups, stores, max_group_size or 1)


def pilot_matched_controls(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Match each pilot's test stores to the controls with the closest weekly revenue.

    Matching is greedy and without replacement, in store id order. Once the pool is exhausted, the
    remaining test stores get a null control.
    """
    stores = load_panel_units(spark, source, scope)
    matched_groups = build_matched_groups(
        read_table(spark, source, "pilot_stores"), stores
    )
    return explode_matched_pairs(matched_groups, stores).select(
        "pilot_id",
        col("unit").alias("store_id"),
        col("control").alias("control_id"),
        from_cents("distance").alias("distance"),
    )


def pilot_control_pool(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List each pilot's candidate controls, flagging those in a concurrent pilot as ``busy``.

    A pilot with no end date is open-ended. A draft with no start date overlaps no other pilot.
    """
    pilots, pilot_stores = read_tables(spark, source, "pilots", "pilot_stores")
    stores = load_panel_units(spark, source, scope)
    date_range = struct(
        col("start_date").alias("first"),
        coalesce("end_date", lit("9999-12-31").cast("date")).alias("last"),
    )
    pilots = pilots.select(
        "pilot_id",
        when(date_range["first"] <= date_range["last"], date_range).alias("days"),
    )
    store_periods = (
        pilot_stores.join(pilots, "pilot_id")
        .groupBy("store_id")
        .agg(collect_set("days").alias("booked"))
    )

    def overlaps(other: Column) -> Column:
        return (other["first"] <= col("days.last")) & (
            col("days.first") <= other["last"]
        )

    pools = _build_control_pool(
        pilots.join(build_pilot_groups(pilot_stores, stores), "pilot_id", "left"),
        stores,
    )
    has_overlap = coalesce(exists("booked", overlaps), lit(False)).alias("busy")
    return pools.join(store_periods, "store_id", "left").select(
        "pilot_id", "store_id", has_overlap
    )


def pilot_pool_difference(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare mean weekly revenue between each pilot's stores and all other study stores.

    ``test_level`` and ``pool_level`` average over stores within each week, then over weeks. Both
    averages ignore nulls, so this job includes any store with at least one non-null week.
    """
    has_amount = count("total_rto").over(Window.partitionBy("store_id")) > 0
    panel = materialize(
        store_week_panel(spark, source, scope=scope)
        .withColumn("has_amount", has_amount)
        .filter("has_amount")
    )
    test_panel = panel.join(
        read_table(spark, source, "pilot_stores").distinct(), "store_id"
    )

    def build_revenue_aggs(prefix: str) -> list[Column]:
        return [
            coalesce(F.sum("total_rto"), lit(0)).alias(f"{prefix}_sum"),
            count("total_rto").alias(f"{prefix}_amounts"),
        ]

    # Pair every pilot with every week, including weeks in which none of its stores has a row.
    weekly_totals = (
        panel.groupBy("week")
        .agg(*build_revenue_aggs("all"))
        .agg(collect_list(struct("*")))
        .scalar()
    )
    pool_mean = safe_divide(
        expr("all_sum - test_sum"), expr("all_amounts - test_amounts")
    )
    return (
        test_panel.groupBy("pilot_id")
        .agg(count_distinct("store_id").alias("n_test"))
        .withColumn("weeks", weekly_totals)
        .select("pilot_id", "n_test", inline("weeks"))
        .join(
            test_panel.groupBy("pilot_id", "week").agg(*build_revenue_aggs("test")),
            ["pilot_id", "week"],
            "left",
        )
        .fillna(0, ["test_sum", "test_amounts"])
        .groupBy("pilot_id", "n_test")
        .agg(
            avg(safe_divide("test_sum", "test_amounts")).alias("test_level"),
            avg(pool_mean).alias("pool_level"),
        )
        .select(
            "pilot_id",
            "n_test",
            (panel.agg(count_distinct("store_id")).scalar() - col("n_test")).alias(
                "n_pool"
            ),
            "test_level",
            "pool_level",
            (col("test_level") - col("pool_level")).alias("diff"),
        )
    )


def pilot_match_balance(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return weekly mean revenue per pilot for its test stores, matched controls and full pool.

    In a good match, the controls track the test stores more closely than the pool does.
    """
    panel = materialize(load_panel_series(spark, source, scope))
    stores = index_units(panel, "store_id")
    weekly_totals = prepare_lookup_table(
        panel.select("series", posexplode("weeks").alias("index", "week"))
        .groupBy("index", "week")
        .agg(F.sum(get("series", col("index"))).alias("panel_cents"))
    )
    assignments = explode_arm_assignments(
        build_matched_groups(read_table(spark, source, "pilot_stores"), stores)
    )
    test_cents, control_cents = (
        when(col("arm") == arm, col("cents")) for arm in (1, 2)
    )
    pool_mean = safe_divide(
        col("panel_cents") - F.sum(test_cents), stores.count - count(test_cents)
    )
    return (
        stores.attach(assignments, "position", series="series")
        .select("pilot_id", "arm", posexplode("series").alias("index", "cents"))
        .join(weekly_totals, "index")
        .groupBy("pilot_id", "week", "panel_cents")
        .agg(
            from_cents(avg(test_cents)).alias("test_mean"),
            from_cents(avg(control_cents)).alias("control_mean"),
            from_cents(pool_mean).alias("pool_mean"),
        )
        .drop("panel_cents")
    )


def pilot_spillover_risk(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    max_stores: int = 10,
) -> DataFrame:
    """Count, for each matched pair, the control store's cards also used at the test store.

    These cards can contaminate the control with the pilot's effect, or shift spend away from it.
    ``exposure`` is their share of the control's cards in the study period. A card that is blank
    or used in more than ``max_stores`` stores is treated as communal rather than as one customer.
    It is counted in ``n_communal`` if used at both stores, and is otherwise ignored.
    """
    pair_keys = ["store_id", "control_id"]
    pairs = materialize(
        filter_not_null(
            pilot_matched_controls(spark, source, scope=scope), "control_id"
        )
    )
    pair_stores = (
        pairs.select(*pair_keys)
        .distinct()
        .withColumn("seen_at", explode(array(*pair_keys)))
    )
    # The collected set is bounded by the chain's store count, even for a shared cashier card.
    is_communal = (size("stores") > max_stores) | (trim("card_no") == "")
    card_stores = (
        filter_card_receipts(read_table(spark, source, "receipts"), scope.period)
        .groupBy("card_no")
        .agg(collect_set("store_id").alias("stores"))
        .select(
            "card_no", is_communal.alias("communal"), explode("stores").alias("seen_at")
        )
    )
    in_both_stores = col("n_sides") == 2
    is_personal = ~col("communal")
    card_counts = (
        card_stores.join(prepare_lookup_table(pair_stores), "seen_at")
        .groupBy(*pair_keys, "card_no", "communal")
        .agg(
            count("*").alias("n_sides"),
            expr("bool_or(seen_at = control_id) AS at_control"),
        )
        .groupBy(*pair_keys)
        .agg(
            count_if(is_personal & col("at_control")).alias("n_control_cards"),
            count_if(is_personal & in_both_stores).alias("n_shared"),
            count_if(~is_personal & in_both_stores).alias("n_communal"),
        )
    )
    return (
        pairs.join(card_counts, pair_keys, "left")
        .select("pilot_id", *pair_keys, "n_control_cards", "n_shared", "n_communal")
        .fillna(0)
        .withColumn("exposure", safe_divide("n_shared", "n_control_cards"))
    )


def pilot_synthetic_control(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Fit a synthetic control per pilot: the pool store weights that best track its test stores.

    Weights are non-negative and sum to 1; most are 0. ``fit_error`` is the RMSE across weeks
    between the synthetic control and the test stores' mean.
    """
    stores = load_panel_units(spark, source, scope)
    groups = materialize(
        build_pilot_groups(read_table(spark, source, "pilot_stores"), stores)
    )
    members = groups.select("pilot_id", explode("members").alias("position"))
    weekly_means = array(*(avg(get("series", week)) for week in range(scope.n_weeks)))
    targets = (
        stores.attach(members, "position", series="series")
        .groupBy("pilot_id")
        .agg(weekly_means.alias("target"))
    )
    donors = _build_control_pool(groups.join(targets, "pilot_id"), stores).select(
        col("pilot_id").alias("problem"),
        col("store_id").alias("donor"),
        "series",
        "target",
    )
    return fit_convex_weights(donors).select(
        col("problem").alias("pilot_id"),
        col("donor").alias("store_id"),
        "weight",
        (from_cents("error") / scope.n_weeks**0.5).alias("fit_error"),
    )


def _build_control_pool(groups: DataFrame, stores: Units) -> DataFrame:
    """Return one row per group and non-member panel store, with ``store_id`` and ``series``."""
    all_positions = F.slice(
        sequence(lit(0), lit(stores.count).cast("bigint")), 1, stores.count
    )
    pool_positions = array_except(all_positions, coalesce("members", array()))
    candidates = (
        repartition_across_cores(groups, "pilot_id")
        .withColumn("position", explode(pool_positions))
        .drop("members")
    )
    return stores.attach(candidates, "position", store_id="unit", series="series")
