"""Customer reach: approximate distinct card counts at store, region and chain level."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.operators.selection import filter_card_receipts
from tillroll.sources.sinks import write_table
from tillroll.sources.warehouse import Source, read_tables

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


def approx_customer_reach(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct cards per store, region and chain, by month and over all months.

    Receipts are scanned once to build a HyperLogLog sketch per store and month, which is written to
    ``output``. All estimates are unions of those sketches; see ``estimate_reach_from_sketches``.
    """
    receipts, stores = read_tables(spark, source, "receipts", "stores")
    sketches = (
        filter_card_receipts(receipts)
        .groupBy("store_id", month_start())
        .agg(
            count("*").alias("n_receipts"),
            hll_sketch_agg("card_no", SKETCH_BITS).alias("cards"),
        )
        .join(stores.select("store_id", "region_name"), "store_id")
    )
    return estimate_reach_from_sketches(
        write_table(sketches, output, "approx_customer_reach")
    )


def estimate_reach_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up any subset of stored sketches to each ``level``. A null month means all months."""
    location_keys = [["region_name", "store_id"], ["region_name"], []]
    grouping_sets = [
        keys + month_key for keys in location_keys for month_key in (["month"], [])
    ]
    level = (
        when(grouping("store_id") == 0, "store")
        .when(grouping("region_name") == 0, "region")
        .otherwise("chain")
    )
    return (
        sketches.groupingSets(grouping_sets, "region_name", "store_id", "month")
        .agg(
            level.alias("level"),
            F.sum("n_receipts").alias("n_receipts"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("n_cards"),
        )
        .select("level", "region_name", "store_id", "month", "n_receipts", "n_cards")
    )
