"""Customer preferences, segmentation and similarity by loyalty card."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillroll.functions.dates import Period
from tillroll.functions.money import from_cents, safe_divide, total, sum_or_zero
from tillroll.operators.clustering import k_means
from tillroll.operators.frequency import most_frequent
from tillroll.operators.neighbours import (
    CELL_SIZE,
    find_neighbours_by_cell,
    explode_neighbours,
)
from tillroll.operators.sales import count_card_category_lines
from tillroll.operators.selection import filter_card_receipts, filter_not_null
from tillroll.plans.customers.loyalty import load_loyal_card_units
from tillroll.plans.defaults import LOYALTY_FORMAT, LOYALTY_YEAR, SEED
from tillroll.sources.warehouse import Source, read_table, read_tables

MIDYEAR = date(2019, 7, 1)


def customer_favourite_category(
    spark: SparkSession, source: Source, *, period: Period = LOYALTY_YEAR
) -> DataFrame:
    """Return each card's most frequent level-2 category and its share of the card's receipt lines.

    Unknown products are grouped under a null category, which can rank first but sorts last in ties.
    """
    lines, receipts, products = read_tables(
        spark, source, "receipt_lines", "receipts", "products"
    )
    return (
        count_card_category_lines(
            lines, filter_card_receipts(receipts, period), products
        )
        .groupBy("card_no")
        .agg(
            most_frequent("category_l2", "n_lines").alias("most_freq_category"),
            F.max("n_lines").alias("n_lines"),
            safe_divide(F.max("n_lines"), F.sum("n_lines")).alias("share"),
        )
    )


def favourite_store_migration(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    split: date = MIDYEAR,
) -> DataFrame:
    """Aggregate card counts and spend by favourite store before and on or after ``split``.

    A null store means that the cards made no purchases in that part of the period.
    """
    receipts = filter_card_receipts(read_table(spark, source, "receipts"), period)
    is_before_split = col("txn_date") < split
    spend_aggs = [total(name).alias(name) for name in ("spend_before", "spend_after")]
    return (
        filter_not_null(receipts, "txn_id", "store_id")
        .groupBy("card_no", "store_id")
        .agg(
            F.sum(when(is_before_split, 1)).alias("visits_before"),
            F.sum(when(~is_before_split, 1)).alias("visits_after"),
            sum_or_zero(where=is_before_split).alias("spend_before"),
            sum_or_zero(where=~is_before_split).alias("spend_after"),
        )
        .groupBy("card_no")
        .agg(
            most_frequent("store_id", "visits_before").alias("from_store"),
            most_frequent("store_id", "visits_after").alias("to_store"),
            *spend_aggs,
        )
        .groupBy("from_store", "to_store")
        .agg(count("*").alias("n_cards"), *spend_aggs)
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    segments: int = 6,
    min_lines: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Cluster cards with k-means on their share of receipt lines per level-2 category.

    Cards with fewer than ``min_lines`` lines have too little data and are excluded. ``distance`` is
    the distance from a card's feature vector to its segment's centroid.
    """
    lines, receipts, products = read_tables(
        spark, source, "receipt_lines", "receipts", "products"
    )
    categories = products.agg(sort_array(collect_set("category_l2"))).scalar()
    category_shares = transform(
        "categories",
        lambda category: coalesce(try_element_at("mix", category), lit(0))
        / col("n_lines"),
    )
    card_features = (
        filter_not_null(
            count_card_category_lines(
                lines, filter_card_receipts(receipts, period), products
            ),
            "category_l2",
        )
        .groupBy("card_no")
        .agg(
            map_from_entries(collect_list(struct("category_l2", "n_lines"))).alias(
                "mix"
            ),
            F.sum("n_lines").alias("n_lines"),
        )
        .filter(col("n_lines") >= min_lines)
        .withColumn("categories", categories)
        .select("card_no", "n_lines", category_shares.alias("vector"))
    )
    return k_means(card_features, "card_no", segments, seed).withColumnRenamed(
        "cluster", "segment"
    )


def approx_customer_neighbours(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    store_format: str = LOYALTY_FORMAT,
    neighbours: int = 5,
    reach: float = 0.5,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each loyal card's approximate nearest neighbours by monthly spend.

    To avoid an all-pairs comparison, each card is compared with its own cell (up to about
    ``cell_size`` similar cards), then with the cells within ``reach`` times the search radius found
    there. Regardless of the number of cards, a few true neighbours may be missed unless ``reach``
    is 1, but every reported ``distance`` is exact.
    """
    cards = load_loyal_card_units(spark, source, period, store_format)
    neighbour_lists = find_neighbours_by_cell(
        cards, neighbours, reach=reach, cell_size=cell_size
    )
    return explode_neighbours(neighbour_lists, cards).select(
        col("unit").alias("card_no"),
        "neighbour_rank",
        "neighbour",
        from_cents("distance").alias("distance"),
    )
