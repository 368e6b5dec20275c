"""Similarity between panel stores, based on weekly revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, transform

from tillroll.functions.money import from_cents
from tillroll.functions.vectors import distance, vector_sum
from tillroll.operators.clustering import k_means
from tillroll.operators.neighbours import (
    compute_pairwise_distances,
    find_nearest_neighbours,
    explode_neighbours,
)
from tillroll.operators.pairing import pair_nearest_units
from tillroll.plans.defaults import SEED
from tillroll.plans.stores.panel import (
    DEFAULT_SCOPE,
    Scope,
    load_panel_series,
    load_panel_units,
)
from tillroll.sources.warehouse import Source


def store_pair_distances(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute pairwise Euclidean distances between the raw weekly revenue of panel stores.

    The output size is quadratic in the number of stores. To find similar stores, use
    ``store_nearest_neighbours``, which avoids building the full table.
    """
    return compute_pairwise_distances(load_panel_units(spark, source, scope)).select(
        col("unit_a").alias("store_a"),
        col("unit_b").alias("store_b"),
        from_cents("distance").alias("distance"),
    )


def store_nearest_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    neighbours: int = 10,
) -> DataFrame:
    """Find each panel store's nearest neighbours by weekly revenue, breaking ties by lowest ID."""
    stores = load_panel_units(spark, source, scope)
    return explode_neighbours(
        find_nearest_neighbours(stores, neighbours), stores
    ).select(
        col("unit").alias("store_id"),
        "neighbour_rank",
        col("neighbour").alias("neighbour_id"),
        from_cents("distance").alias("distance"),
    )


def store_twin_pairs(
    spark: SparkSession, source: Source, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Greedily pair panel stores for a matched-pairs experiment, closest unmatched stores first.

    With an odd number of stores, the remaining store has a null ``twin_id``.
    """
    stores = load_panel_units(spark, source, scope)
    paired_stores = stores.table.join(pair_nearest_units(stores), "position", "left")
    return stores.attach(
        paired_stores, "twin", twin_id="unit", twin_series="series"
    ).select(
        col("unit").alias("store_id"),
        "twin_id",
        from_cents(distance("series", "twin_series")).alias("distance"),
    )


def store_shape_clusters(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = DEFAULT_SCOPE,
    clusters: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Cluster panel stores by normalised weekly revenue, for use as experiment strata.

    Each series is divided by its mean to remove the effect of store size. Stores without a
    positive total are excluded. ``distance`` is measured from the normalised series to its
    cluster centroid.
    """
    normalised_series = transform("series", lambda revenue: revenue / col("level"))
    features = (
        load_panel_series(spark, source, scope)
        .withColumn("level", vector_sum("series") / size("series"))
        .filter(col("level") > 0)
        .select("store_id", normalised_series.alias("vector"))
    )
    return k_means(features, "store_id", clusters, seed)
