"""Recommendations of products that a card has not purchased yet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    floor,
    getbit,
    lit,
    lower,
    map_from_entries,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    try_element_at,
    xxhash64,
)

from tillroll.functions.dates import Period
from tillroll.operators.frequency import top_n_per_group
from tillroll.operators.placement import (
    add_join_hint,
    estimate_key_load,
    prepare_lookup_table,
    materialize_with_size,
    estimate_task_count,
)
from tillroll.operators.selection import filter_card_receipts, filter_not_null
from tillroll.plans.defaults import LOYALTY_YEAR
from tillroll.sources.scratch import stage
from tillroll.sources.warehouse import Source, read_tables

# Product sets are bitmaps: ``bits`` encodes one block (``shelf``) of a category (``aisle``).
BITMAP_KEY = ["aisle", "shelf"]
PRODUCTS_PER_BITMAP = 64


def product_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    top: int = 10,
    min_products: int = 10,
    prior_products: float = 30.0,
) -> DataFrame:
    """Recommend to each regular card the ``top`` products that it did not purchase in the period.

    A product's score is the card's affinity for its level-2 category times the product's share of
    that category's purchases. Affinity is the card's product count in the category plus a prior of
    ``prior_products`` pseudo-counts distributed by overall demand, which smooths short histories
    towards the population. Only a category's most popular unpurchased products can reach the top,
    so only those are scored.
    """
    lines, receipts, products = read_tables(
        spark, source, "receipt_lines", "receipts", "products"
    )
    positions, n_bytes = materialize_with_size(_assign_bitmap_positions(products))
    purchases = stage(
        _build_purchase_bitmaps(
            lines,
            filter_card_receipts(receipts, period),
            add_join_hint(positions, n_bytes),
        )
    )
    ranked_products, n_bytes = materialize_with_size(
        _rank_products_by_demand(positions, purchases)
    )
    category_demand = ranked_products.groupBy("aisle").agg(
        F.sum("demand").alias("demand")
    )
    histories = _build_purchase_histories(purchases, ranked_products, top)
    candidates = (
        _compute_card_affinities(
            histories.filter(col("n_bought") >= min_products),
            category_demand,
            prior_products,
            top,
        )
        .withColumn("rank", explode("unbought"))
        .join(add_join_hint(ranked_products, n_bytes), ["aisle", "rank"])
        .select("card_no", "product_id", (col("taste") * col("demand")).alias("score"))
    )
    top_products = top_n_per_group(
        candidates, ["card_no"], [desc("score"), "product_id"], top, "rec_rank"
    )
    return top_products.select("card_no", "rec_rank", "product_id")


def _assign_bitmap_positions(products: DataFrame) -> DataFrame:
    """Assign each product a category hash (``aisle``), block index (``shelf``) and ``bit``."""
    category_hash = xxhash64(lower(trim("category_l2")))
    index = (
        row_number().over(Window.partitionBy(category_hash).orderBy("product_id")) - 1
    )
    position = floor(index / PRODUCTS_PER_BITMAP), index % PRODUCTS_PER_BITMAP
    return products.select("product_id", category_hash, *position).toDF(
        "product_id", *BITMAP_KEY, "bit"
    )


def _build_purchase_bitmaps(
    lines: DataFrame, receipts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Build each card's bitmaps of purchased products, matching lines to cards by receipt id.

    Lines are aggregated into bitmaps before the join, so an id shared by many cards and many lines
    produces one row per card and block rather than one per card and product.
    """
    receipt_cards = filter_not_null(receipts, "txn_id").select("txn_id", "card_no")
    items = filter_not_null(lines, "txn_id").select("txn_id", "product_id")
    # Partitioning by receipt id lets both sides be grouped and joined without another shuffle.
    key_load = estimate_key_load(
        receipt_cards.select("txn_id").union(items.select("txn_id")), "txn_id"
    )

    def join_bitmaps_to_cards(receipt_cards: DataFrame, items: DataFrame) -> DataFrame:
        receipt_bitmaps = (
            items.join(positions, "product_id")
            .groupBy("txn_id", *BITMAP_KEY)
            .agg(bit_or(expr("shiftleft(1L, bit)")).alias("bits"))
        )
        return receipt_bitmaps.join(receipt_cards.distinct().hint("merge"), "txn_id")

    non_skewed, skewed = map(
        join_bitmaps_to_cards, key_load.split(receipt_cards), key_load.split(items)
    )
    return (
        non_skewed.union(skewed)
        .groupBy("card_no", *BITMAP_KEY)
        .agg(bit_or("bits").alias("bits"))
    )


def _filter_by_bitmap(values_by_bit: Column) -> Column:
    return F.filter(values_by_bit, lambda _, bit: getbit("bits", bit) == 1)


def _rank_products_by_demand(positions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add each product's ``demand`` (buyer count, or 0.01 if none) and rank within its category."""
    buyer_counts = (
        purchases.groupBy(*BITMAP_KEY, "bits")
        .count()
        .withColumn(
            "bit", explode(_filter_by_bitmap(lit(list(range(PRODUCTS_PER_BITMAP)))))
        )
        .groupBy(*BITMAP_KEY, "bit")
        .agg(F.sum("count").alias("buyers"))
    )
    demand_window = Window.partitionBy("aisle").orderBy(desc("demand"), "product_id")
    return (
        positions.join(buyer_counts, [*BITMAP_KEY, "bit"], "left")
        .withColumn("demand", coalesce("buyers", lit(0.01)))
        .withColumn("rank", row_number().over(demand_window))
    )


def _build_purchase_histories(
    purchases: DataFrame, ranked_products: DataFrame, top: int
) -> DataFrame:
    """Return one row per card with its product count and top unpurchased ranks per category."""
    rank_by_bit = sort_array(collect_list(struct("bit", "rank")))["rank"]
    rank_lookup = prepare_lookup_table(
        ranked_products.groupBy(*BITMAP_KEY).agg(rank_by_bit.alias("ranks"))
    )
    purchased_ranks = flatten(collect_list(_filter_by_bitmap(col("ranks"))))
    n_bought = size("ranks")
    unpurchased_ranks = F.slice(
        array_except(sequence(lit(1), n_bought + top), "ranks"), 1, top
    )
    history = struct(n_bought.alias("n_bought"), unpurchased_ranks.alias("unbought"))
    # Skew is bounded: even a shared checkout card has at most one row per block. Partitions are
    # sized for the later candidate sort, which runs in the same tasks on several times more rows.
    return (
        purchases.repartition(
            estimate_task_count(purchases, weight=1 + top // 2), "card_no"
        )
        .join(rank_lookup, BITMAP_KEY)
        .groupBy("card_no", "aisle")
        .agg(purchased_ranks.alias("ranks"))
        .groupBy("card_no")
        .agg(
            F.sum(n_bought).alias("n_bought"),
            map_from_entries(collect_list(struct("aisle", history))).alias("histories"),
        )
    )


def _compute_card_affinities(
    histories: DataFrame, category_demand: DataFrame, prior_products: float, top: int
) -> DataFrame:
    """Return affinity per unit of demand (``taste``) and ``unbought`` ranks by card and category."""
    demand_map = category_demand.agg(
        map_from_entries(collect_list(struct("aisle", "demand")))
    )
    prior = prior_products / category_demand.agg(F.sum("demand")).scalar()
    history = try_element_at("histories", "aisle")
    return (
        histories.withColumn("aisles", demand_map.scalar())
        .select(
            "card_no", "histories", explode("aisles").alias("aisle", "aisle_demand")
        )
        .select(
            "card_no",
            "aisle",
            (coalesce(history["n_bought"], lit(0)) / col("aisle_demand") + prior).alias(
                "taste"
            ),
            coalesce(history["unbought"], sequence(lit(1), lit(top))).alias("unbought"),
        )
    )
