"""Item co-occurrence counts within groups, such as products per receipt or stores per card."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tillroll.operators.placement import prepare_lookup_table, repartition_across_cores
from tillroll.operators.selection import filter_not_null
from tillroll.sources.scratch import stage

GROUP_CHUNK_SIZE = 256


@dataclass(frozen=True)
class GroupedItems:
    """The distinct items of each group, stored so that no row or task holds an oversized group.

    A group of up to ``piece_size`` input rows is a single row of ``table``, with ``items`` sorted
    in ascending order. A larger group is flagged as ``wide`` and has one row per item.
    """

    table: DataFrame
    piece_size: int

    def narrow(self) -> DataFrame:
        return self.table.filter("NOT wide")

    def wide(self) -> DataFrame:
        return self.table.filter("wide").select("group", get("items", 0).alias("item"))

    def items(self) -> DataFrame:
        """Return one row per ``group`` and ``item``, for both narrow and wide groups."""
        return self.table.select("group", explode("items").alias("item"))

    def count(self) -> int:
        n_wide = count_distinct(when(col("wide"), col("group")))
        return self.table.agg(count_if(~col("wide")) + n_wide).first()[0]


def collect_group_items(
    df: DataFrame, group_col: str, item_col: str, piece_size: int = GROUP_CHUNK_SIZE
) -> GroupedItems:
    """Collect the distinct non-null items of each non-null group and stage them for reuse."""
    group_items = filter_not_null(df, group_col, item_col).select(
        col(group_col).alias("group"), col(item_col).alias("item")
    )
    wide_groups = prepare_lookup_table(
        group_items.groupBy("group").count().filter(col("count") > piece_size)
    )
    is_wide = col("count").isNotNull()
    table = (
        group_items.join(wide_groups, "group", "left")
        .groupBy("group", when(is_wide, col("item")).alias("lone_item"))
        .agg(sort_array(collect_set("item")).alias("items"))
        .select("group", col("lone_item").isNotNull().alias("wide"), "items")
    )
    return GroupedItems(stage(table), piece_size)


def find_frequent_pairs(groups: GroupedItems, min_shared: int) -> DataFrame:
    """Return item pairs ``a < b`` that co-occur in ``n_shared >= min_shared`` groups.

    ``n_a`` and ``n_b`` are the number of groups that contain each item.

    Counts are exact, but the largest groups, such as a till card used in every store, are not
    exploded into pairs. A qualifying pair must also co-occur outside the ``min_shared - 1`` widest
    groups, so candidates come from the other groups and the widest are only looked up afterwards.
    Any remaining wide group is split into chunks that run in separate tasks. Pairs are aggregated
    map-side, so only counts are shuffled.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, not {min_shared}")
    group_sizes = groups.wide().groupBy("group").count()
    largest_groups = [
        row.group
        for row in group_sizes.orderBy(desc("count"), "group").take(min_shared)
    ]
    deferred_groups = largest_groups[: min_shared - 1]
    is_deferred = col("group").isin(deferred_groups)

    deferred_by_item = (
        groups.wide().filter(is_deferred).groupBy("item").agg(collect_list("group"))
    )
    frequent_items = prepare_lookup_table(
        groups.items()
        .groupBy("item")
        .count()
        .filter(col("count") >= min_shared)
        .join(deferred_by_item, "item", "left")
    )
    pairs = _explode_pairs(groups.narrow())
    if largest_groups != deferred_groups:
        remaining_wide = (
            groups.wide().filter(~is_deferred).join(frequent_items, "item", "left_semi")
        )
        chunk_counts = group_sizes.select(
            "group", ceil(col("count") / groups.piece_size).alias("pieces")
        )
        pairs = pairs.union(
            _generate_tiled_pairs(
                remaining_wide.join(prepare_lookup_table(chunk_counts), "group")
            )
        )

    n_shared_deferred = coalesce(
        array_size(array_intersect("aside_a", "aside_b")), lit(0)
    )
    return (
        pairs.groupBy("a", "b")
        .count()
        .filter(col("count") >= min_shared - len(deferred_groups))
        .join(frequent_items.toDF("a", "n_a", "aside_a"), "a")
        .join(frequent_items.toDF("b", "n_b", "aside_b"), "b")
        .select(
            "a", "b", (col("count") + n_shared_deferred).alias("n_shared"), "n_a", "n_b"
        )
        .filter(col("n_shared") >= min_shared)
    )


def _explode_pairs(item_lists: DataFrame) -> DataFrame:
    following_items = F.slice("items", col("index") + 2, size("items"))
    return item_lists.select("items", posexplode("items").alias("index", "a")).select(
        "a", explode(following_items).alias("b")
    )


def _generate_tiled_pairs(group_items: DataFrame) -> DataFrame:
    """Generate item pairs by hashing each group into ``pieces`` chunks and joining two per tile."""
    chunks = group_items.groupBy(
        "group", "pieces", pmod(xxhash64("item"), col("pieces")).alias("piece")
    ).agg(collect_list("item").alias("items"))
    tile_key = ["group", "row", "column"]
    left_chunks = chunks.select(
        "group", "piece", explode(sequence("piece", col("pieces") - 1)), "items"
    ).toDF(*tile_key, "left")
    right_chunks = chunks.select(
        "group", explode(sequence(lit(0), "piece")), "piece", "items"
    ).toDF(*tile_key, "right")
    return (
        repartition_across_cores(left_chunks, *tile_key)
        .join(repartition_across_cores(right_chunks, *tile_key).hint("merge"), tile_key)
        .select("row", "column", "right", explode("left").alias("x"))
        .select("row", "column", "x", explode("right").alias("y"))
        .filter((col("row") != col("column")) | (col("x") < col("y")))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )
