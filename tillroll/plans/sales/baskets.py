"""Market basket analysis. A basket is the set of items that share a receipt id."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from tillroll.functions.dates import Period
from tillroll.functions.money import safe_divide
from tillroll.functions.retail import contains_keyword
from tillroll.operators.cooccurrence import find_frequent_pairs, collect_group_items
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.operators.ordering import add_row_positions
from tillroll.operators.placement import prepare_lookup_table
from tillroll.operators.selection import filter_by_period, filter_not_null
from tillroll.plans.defaults import REPORT_KEYWORD, REPORT_PERIOD
from tillroll.sources.scratch import materialize, stage
from tillroll.sources.warehouse import Source, read_table, read_tables


def keyword_basket_attachment(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = REPORT_PERIOD,
    keyword: str = REPORT_KEYWORD,
) -> DataFrame:
    """Compute each category's attach rate and lift in baskets that contain keyword products.

    ``attach_rate`` is the share of keyword baskets that contain a non-keyword product from the
    category; ``lift`` divides it by the same share across all baskets. Each basket is reduced to
    its distinct level-2 categories, which bounds the size of very large baskets.
    """
    lines, products = read_tables(spark, source, "receipt_lines", "products")
    products = products.withColumn("is_keyword", contains_keyword(keyword))
    # Count each basket once per category and once in a total row that provides the denominators.
    category_key = expr("struct(false AS overall, category_l2)")
    overall_key = expr("struct(true AS overall, string(NULL) AS category_l2)")
    counts = materialize(
        filter_not_null(filter_by_period(lines, period), "txn_id")
        .join(products, "product_id")
        .groupBy("txn_id")
        .agg(
            bool_or("is_keyword").alias("has_keyword"),
            collect_set(when(~col("is_keyword"), category_key)).alias("categories"),
        )
        .select("has_keyword", inline(array_append("categories", overall_key)))
        .groupBy("overall", "category_l2")
        .agg(
            count("*").alias("n_baskets"),
            count_if("has_keyword").alias("n_with_keyword"),
        )
    )
    totals = counts.filter("overall")
    attach_rate = safe_divide(
        "n_with_keyword", totals.select("n_with_keyword").scalar()
    )
    base_rate = safe_divide("n_baskets", totals.select("n_baskets").scalar())
    return counts.filter("NOT overall").select(
        "category_l2",
        "n_baskets",
        "n_with_keyword",
        attach_rate.alias("attach_rate"),
        safe_divide(attach_rate, base_rate).alias("lift"),
    )


def product_pair_affinity(
    spark: SparkSession, source: Source, *, min_baskets: int = 5
) -> DataFrame:
    """Compute basket co-occurrence counts, confidence and lift for product pairs.

    ``confidence`` is the share of baskets with ``product_a`` that also contain ``product_b``;
    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = collect_group_items(
        read_table(spark, source, "receipt_lines"), "txn_id", "product_id"
    )
    confidence = safe_divide("n_shared", "n_a")
    return find_frequent_pairs(baskets, min_baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("n_shared").alias("n_both"),
        "n_a",
        "n_b",
        confidence.alias("confidence"),
        safe_divide(confidence * baskets.count(), "n_b").alias("lift"),
    )


def frequent_category_sets(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 5,
    min_support: float = 0.001,
) -> DataFrame:
    """Find all frequent itemsets of two or more level-4 categories.

    Categories are compared in lowercase. An itemset must meet both ``min_baskets`` and
    ``min_support``. Basket size is bounded by the number of categories, and only frequent itemsets
    are extended, so a bulk purchase is never expanded into all its subsets.
    """
    lines, products = read_tables(spark, source, "receipt_lines", "products")
    lines = filter_not_null(lines, "txn_id")
    product_categories = products.filter(col("category_l4") != "").select(
        "product_id", lower("category_l4").alias("category")
    )
    # Encode categories as integers in ascending order of frequency.
    line_counts = (
        lines.groupBy("product_id").count().join(product_categories, "product_id")
    )
    ranked_categories, _ = add_row_positions(
        line_counts.groupBy("category").agg(F.sum("count").alias("n_lines")),
        "n_lines",
        "category",
    )
    codes = prepare_lookup_table(
        product_categories.join(ranked_categories, "category").select(
            "product_id", "position"
        )
    )
    baskets = stage(
        lines.join(codes, "product_id")
        .groupBy("txn_id")
        .agg(sort_array(collect_set("position")).alias("items"))
        .select("items")
    )
    n_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * n_baskets))
    n_infrequent = ranked_categories.filter(col("n_lines") < min_count).count()
    pruned_baskets = baskets.select(
        F.filter("items", lambda code: code >= n_infrequent).alias("items")
    )
    return (
        find_frequent_itemsets(pruned_baskets, min_count)
        .withColumn("position", explode("items"))
        .join(ranked_categories, "position")
        .groupBy("items", "n_baskets")
        .agg(sort_array(collect_list("category")).alias("categories"))
        .select(
            "categories",
            size("categories").alias("set_size"),
            "n_baskets",
            safe_divide("n_baskets", lit(n_baskets)).alias("support"),
        )
    )
