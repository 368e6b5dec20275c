"""Streaming jobs that compute per-card profiles and alerts from receipts.

Per-card state grows with the number of cards and may never expire, so it is kept in stored
aggregate tables that each batch appends to. The streaming queries themselves are stateless.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
)

from tillroll.functions.dates import Period, date_isin
from tillroll.operators.placement import (
    estimate_key_load,
    prepare_lookup_table,
    estimate_task_count,
)
from tillroll.operators.profiles import (
    WEEKDAY_VISIT_COLUMNS,
    merge_summaries,
    build_card_profiles,
    summarise_visits,
)
from tillroll.operators.selection import filter_card_receipts, filter_not_null
from tillroll.plans.customers.loyalty import build_card_visits
from tillroll.plans.defaults import LOYALTY_FORMAT, LOYALTY_MONTHS, LOYALTY_YEAR
from tillroll.sources.ledger import TableStore, StoredTable
from tillroll.sources.scratch import resolve_output_dir
from tillroll.sources.warehouse import Source, read_table, stream_table
from tillroll.streaming.runner import DEFAULT_TRIGGER, TriggerConfig, run_append_stream

SUMMARY_SCHEMA = (
    "card_no string, plant bigint, region_name string, revenue decimal(28,2), months int, "
    + ", ".join(f"{name} bigint" for name in WEEKDAY_VISIT_COLUMNS.values())
)
PROFILE_SCHEMA = (
    "zloyid string, active_months int, is_loyal boolean, total_rto decimal(28,2), "
    "total_traffic bigint, n_plants bigint, most_freq_plant bigint, most_freq_weekday int, "
    "version bigint"
)

CARD_STORE_VISITS = StoredTable(
    "sightings",
    "card_no string, store_id bigint, day date, n_receipts bigint",
    partition="unix_date(day) div 7",
    order=("day",),
)
ALERTS = StoredTable(
    "alerts",
    "card_no string, window_end date, n_stores bigint, n_receipts bigint",
    partition="unix_date(window_end) div 7",
)
# Each visit expands to at most three rows: window entry, window exit and a new-day marker.
STEPS_PER_VISIT = 3


def stream_loyal_customer_profile(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = LOYALTY_YEAR,
    months: int = LOYALTY_MONTHS,
    store_format: str = LOYALTY_FORMAT,
    partitions: int = 8,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None,
) -> DataFrame:
    """Maintain a profile per card, flagged as loyal once the card has ``months`` active months.

    Each batch appends partial aggregates per card and store, plus a new profile version for each
    card in the batch. Readers select the latest version and the table store periodically compacts
    older ones, so a batch writes only what it changes. Both tables are hash-partitioned by card
    into ``partitions`` partitions.
    """
    summaries_table, profiles_table = (
        StoredTable(
            name, schema, f"pmod(xxhash64({card_col}), {partitions})", order=(card_col,)
        )
        for name, schema, card_col in [
            ("summaries", SUMMARY_SCHEMA, "card_no"),
            ("profiles", PROFILE_SCHEMA, "zloyid"),
        ]
    )

    def write_batch(table_store: TableStore, visits: DataFrame) -> None:
        new_summaries = table_store.append(
            summaries_table, summarise_visits(visits), merge_summaries
        )
        batch_cards = prepare_lookup_table(new_summaries.select("card_no").distinct())
        summaries = table_store.read(
            summaries_table, table_store.partitions_of(summaries_table, batch_cards)
        )
        updated_profiles = build_card_profiles(
            merge_summaries(summaries.join(batch_cards, "card_no", "left_semi"))
        )
        extra_columns = {
            "is_loyal": col("active_months") == months,
            "version": lit(table_store.version),
        }
        table_store.append(
            profiles_table,
            updated_profiles.withColumns(extra_columns),
            _get_latest_profiles,
        )

    # Streaming profiles exclude the region, so renaming one must not split a store's aggregates.
    stores = read_table(spark, source, "stores").withColumn("region_name", lit(""))
    receipts = stream_table(spark, source, "receipts", pace.files_per_batch)
    output_dir = resolve_output_dir(spark, output, "stream_loyal_customer_profile")
    table_store = TableStore(
        spark, output_dir, period=period, months=months, store_format=store_format
    )
    run_append_stream(
        build_card_visits(receipts, stores, period, store_format),
        table_store,
        write_batch,
        pace,
    )
    return _get_latest_profiles(table_store.read(profiles_table)).drop("version")


def stream_shared_card_alerts(
    spark: SparkSession,
    source: Source,
    *,
    window_days: int = 7,
    min_stores: int = 4,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    output: str | None = None,
) -> DataFrame:
    """Alert when a card is used in at least ``min_stores`` stores within ``window_days`` days.

    Emits one alert per card and purchase date that ends such a window. A late-arriving receipt
    updates the windows that contain it; only the surrounding dates are read, and the scan is
    filtered to the cards in the batch.
    """

    def write_batch(table_store: TableStore, batch_visits: DataFrame) -> None:
        regular_counts, skewed_counts = (
            subset.groupBy(*batch_visits.columns).agg(count("*").alias("n_receipts"))
            for subset in estimate_key_load(batch_visits, *batch_visits.columns).split(
                batch_visits
            )
        )
        new_days = table_store.append(
            CARD_STORE_VISITS, regular_counts.union(skewed_counts)
        ).select("card_no", "day")
        visits = _read_visits_in_windows(table_store, new_days, window_days)
        n_tasks = estimate_task_count(visits, STEPS_PER_VISIT)
        batch_cards = prepare_lookup_table(new_days.select("card_no").distinct())
        matched_visits = visits.join(batch_cards, "card_no", "left_semi")
        multi_store_cards = prepare_lookup_table(
            _find_multi_store_cards(matched_visits, min_stores, n_tasks)
        )
        windows = recompute_affected_windows(
            visits.join(multi_store_cards, "card_no", "left_semi"),
            new_days.join(multi_store_cards, "card_no", "left_semi"),
            window_days,
            n_tasks,
        )
        alerts = windows.filter(col("n_stores") >= min_stores)
        table_store.upsert(ALERTS, alerts, ["card_no", "window_end"])

    receipts = stream_table(spark, source, "receipts", pace.files_per_batch)
    card_visits = filter_not_null(filter_card_receipts(receipts), "store_id").select(
        "card_no", "store_id", col("txn_date").alias("day")
    )
    output_dir = resolve_output_dir(spark, output, "stream_shared_card_alerts")
    table_store = TableStore(
        spark, output_dir, window_days=window_days, min_stores=min_stores
    )
    run_append_stream(card_visits, table_store, write_batch, pace)
    return table_store.read(ALERTS)


def recompute_affected_windows(
    visits: DataFrame, new_days: DataFrame, window_days: int, n_tasks: int | None = None
) -> DataFrame:
    """Count distinct stores and receipts for each window that contains one of ``new_days``.

    Only windows ending on one of the card's purchase dates are returned. Each visit emits +1 on
    its date and -1 either ``window_days`` later or at the next visit to that store, whichever
    comes first. The running sum of these deltas is the distinct store count, which avoids
    collecting sets of stores. Rows are repartitioned into ``n_tasks`` partitions before each sort
    or aggregation; the default scales with the input to keep task size constant.
    """
    n_tasks = n_tasks or estimate_task_count(visits, STEPS_PER_VISIT)
    # Partitioning by card alone would serve both windows, but a shared card would skew one task.
    next_visit = lead("day").over(
        Window.partitionBy("card_no", "store_id").orderBy("day")
    )
    intervals = visits.repartition(n_tasks, "card_no", "store_id").withColumn(
        "until", least(date_add("day", window_days), next_visit)
    )
    deltas = intervals.selectExpr(
        "card_no",
        "stack(2, day, 1, n_receipts, until, -1, 0L) AS (day, step, n_receipts)",
    )
    cumulative_window = Window.partitionBy("card_no").orderBy(unix_date("day"))
    rolling_window = cumulative_window.rangeBetween(1 - window_days, 0)
    return (
        deltas.unionByName(
            new_days.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .repartition(n_tasks, "card_no", "day")
        .groupBy("card_no", "day")
        .agg(
            F.sum("step").alias("step"),
            F.sum("n_receipts").alias("n_today"),
            F.max("is_new").alias("is_new"),
        )
        .repartition(n_tasks, "card_no")
        .select(
            "card_no",
            col("day").alias("window_end"),
            F.sum("step").over(cumulative_window).alias("n_stores"),
            F.sum("n_today").over(rolling_window).alias("n_receipts"),
            (F.max("is_new").over(rolling_window) & (col("n_today") > 0)).alias(
                "revised"
            ),
        )
        .filter("revised")
        .drop("revised")
    )


def _get_latest_profiles(profiles: DataFrame) -> DataFrame:
    latest_profile = max_by(struct(*profiles.drop("zloyid").columns), "version")
    return (
        profiles.groupBy("zloyid")
        .agg(latest_profile.alias("newest"))
        .select("zloyid", "newest.*")
    )


def _read_visits_in_windows(
    table_store: TableStore, new_days: DataFrame, window_days: int
) -> DataFrame:
    """Read the stored visits for all dates covered by a window containing one of ``new_days``."""
    date_range = sequence(
        date_sub("day", window_days - 1), date_add("day", window_days - 1)
    )
    days = (
        new_days.select("day")
        .distinct()
        .select(explode(date_range).alias("day"))
        .distinct()
    )
    stored_visits = table_store.read(
        CARD_STORE_VISITS, table_store.partitions_of(CARD_STORE_VISITS, days)
    )
    return stored_visits.filter(
        date_isin("day", [row["day"] for row in days.collect()])
    )


def _find_multi_store_cards(
    visits: DataFrame, min_stores: int, n_tasks: int
) -> DataFrame:
    """Return the alert candidates: cards used in at least ``min_stores`` distinct stores."""
    return (
        visits.select("card_no", "store_id")
        .repartition(n_tasks, "card_no", "store_id")
        .distinct()
        .repartition(n_tasks, "card_no")
        .groupBy("card_no")
        .count()
        .filter(col("count") >= min_stores)
        .select("card_no")
    )
