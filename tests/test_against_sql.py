"""Check each job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from tests.compare import assert_matches_sql, assert_same_table, connect_duckdb
from tillroll import streaming
from tillroll.plans import customers, experiments, pilots, quality, sales, stores
from tillroll.plans.customers import sql as customers_sql
from tillroll.plans.experiments import sql as experiments_sql
from tillroll.plans.pilots import sql as pilots_sql
from tillroll.plans.quality import sql as quality_sql
from tillroll.plans.sales import sql as sales_sql
from tillroll.plans.stores import sql as stores_sql
from tillroll.streaming import sql as streaming_sql

REFERENCE_SQL = {
    customers.cohort_retention: customers_sql.COHORT_RETENTION,
    customers.customer_favourite: customers_sql.FAVOURITE_STORES,
    customers.customer_favourite_category: customers_sql.CUSTOMER_FAVOURITE_CATEGORY,
    customers.customer_features: customers_sql.LOYAL_CUSTOMER_PROFILE,
    customers.customer_metrics: customers_sql.CUSTOMER_METRICS,
    customers.customer_monthly_flow: customers_sql.CUSTOMER_MONTHLY_FLOW,
    customers.customer_rfm_scores: customers_sql.CUSTOMER_RFM_SCORES,
    customers.customer_store_ranking: customers_sql.CUSTOMER_STORE_RANKING,
    customers.customer_visit_rhythm: customers_sql.CUSTOMER_VISIT_RHYTHM,
    customers.favourite_store_migration: customers_sql.FAVOURITE_STORE_MIGRATION,
    customers.loyal_cards: customers_sql.LOYAL_CARDS,
    customers.loyal_customer_profile: customers_sql.LOYAL_CUSTOMER_PROFILE,
    customers.loyal_customer_receipts: customers_sql.LOYAL_CUSTOMER_RECEIPTS,
    customers.loyalty_visits: customers_sql.LOYALTY_VISITS,
    customers.rolling_loyal_profiles: customers_sql.ROLLING_LOYAL_PROFILES,
    customers.store_averages: customers_sql.STORE_AVERAGES,
    customers.visit_counts: customers_sql.WEEKDAY_VISIT_COUNTS,
    customers.visit_ranking: customers_sql.WEEKDAY_RANKING,
    customers.visits_by_month: customers_sql.VISITS_BY_MONTH,
    customers.visits_by_weekday: customers_sql.VISITS_BY_WEEKDAY,
    experiments.customer_variance_reduction: experiments_sql.CUSTOMER_VARIANCE_REDUCTION,
    experiments.minimum_detectable_effect: experiments_sql.MINIMUM_DETECTABLE_EFFECT,
    pilots.pilot_control_pool: pilots_sql.PILOT_CONTROL_POOL,
    pilots.pilot_effect: pilots_sql.PILOT_EFFECT,
    pilots.pilot_match_balance: pilots_sql.PILOT_MATCH_BALANCE,
    pilots.pilot_matched_controls: pilots_sql.PILOT_MATCHED_CONTROLS,
    pilots.pilot_pool_difference: pilots_sql.PILOT_POOL_DIFFERENCE,
    pilots.pilot_spillover_risk: pilots_sql.PILOT_SPILLOVER_RISK,
    quality.export_table: quality_sql.ALL_RECEIPTS,
    quality.late_arrival_report: quality_sql.LATE_ARRIVAL_REPORT,
    quality.missing_cost_margin: quality_sql.MISSING_COST_MARGIN,
    quality.receipt_line_reconciliation: quality_sql.RECEIPT_LINE_RECONCILIATION,
    quality.receipt_validation: quality_sql.RECEIPT_STATUS_COUNTS,
    quality.receipts_latest_upsert: quality_sql.LATEST_RECEIPTS,
    quality.sales_join_audit: quality_sql.SALES_JOIN_AUDIT,
    quality.scan_table: quality_sql.ALL_RECEIPTS,
    sales.category_weekly_growth: sales_sql.CATEGORY_WEEKLY_GROWTH,
    sales.check_size_histogram: sales_sql.CHECK_SIZE_HISTOGRAM,
    sales.frequent_category_sets: sales_sql.FREQUENT_CATEGORY_SETS,
    sales.keyword_basket_attachment: sales_sql.KEYWORD_BASKET_ATTACHMENT,
    sales.keyword_coverage: sales_sql.KEYWORD_COVERAGE,
    sales.keyword_purchases: sales_sql.KEYWORD_PURCHASES,
    sales.keyword_report_lines: sales_sql.KEYWORD_REPORT_LINES,
    sales.keyword_sales_batch: sales_sql.KEYWORD_SALES_BATCH,
    sales.keyword_trial_and_repeat: sales_sql.KEYWORD_TRIAL_AND_REPEAT,
    sales.like_for_like_growth: sales_sql.LIKE_FOR_LIKE_GROWTH,
    sales.lines_in_period: sales_sql.LINES_IN_PERIOD,
    sales.loyalty_receipts: sales_sql.LOYALTY_RECEIPTS,
    sales.loyalty_sales_lines: sales_sql.LOYALTY_SALES_LINES,
    sales.loyalty_share_weekly: sales_sql.LOYALTY_SHARE_WEEKLY,
    sales.product_abc_classes: sales_sql.PRODUCT_ABC_CLASSES,
    sales.product_margins: sales_sql.PRODUCT_MARGINS,
    sales.product_pair_affinity: sales_sql.PRODUCT_PAIR_AFFINITY,
    sales.report_products: sales_sql.REPORT_PRODUCTS,
    sales.report_stores: sales_sql.REPORT_STORES,
    sales.sales_by_channel: sales_sql.SALES_BY_CHANNEL,
    sales.sales_by_iso_week: sales_sql.SALES_BY_ISO_WEEK,
    sales.sales_rollup: sales_sql.SALES_ROLLUP,
    sales.top_products_per_store: sales_sql.TOP_PRODUCTS_PER_STORE,
    sales.weekly_category_sales: sales_sql.WEEKLY_CATEGORY_SALES,
    sales.weekly_sales_history: sales_sql.WEEKLY_SALES_HISTORY,
    sales.weekly_sales_late_refresh: sales_sql.WEEKLY_CATEGORY_SALES,
    sales.weekly_sales_preview: sales_sql.WEEKLY_CATEGORY_SALES,
    stores.active_store_receipts: stores_sql.ACTIVE_STORE_RECEIPTS,
    stores.numeric_panel: stores_sql.NUMERIC_PANEL,
    stores.panel_stores: stores_sql.PANEL_STORES,
    stores.receipts_in_period: stores_sql.RECEIPTS_IN_PERIOD,
    stores.store_catchment_groups: stores_sql.STORE_CATCHMENT_GROUPS,
    stores.store_customer_overlap: stores_sql.STORE_CUSTOMER_OVERLAP,
    stores.store_nearest_neighbours: stores_sql.STORE_NEAREST_NEIGHBOURS,
    stores.store_pair_distances: stores_sql.STORE_PAIR_DISTANCES,
    stores.store_trading_gaps: stores_sql.STORE_TRADING_GAPS,
    stores.store_week_anomalies: stores_sql.STORE_WEEK_ANOMALIES,
    stores.store_week_coverage: stores_sql.STORE_WEEK_COVERAGE,
    stores.store_week_panel: stores_sql.STORE_WEEK_PANEL,
    stores.store_week_pivot: stores_sql.STORE_WEEK_PIVOT,
    stores.store_week_revenue: stores_sql.STORE_WEEK_REVENUE,
    stores.study_candidates: stores_sql.STUDY_CANDIDATES,
    streaming.stream_loyal_customer_profile: streaming_sql.RUNNING_CARD_PROFILES,
    streaming.stream_pilot_daily_revenue: streaming_sql.PILOT_DAILY_REVENUE,
    streaming.stream_receipt_dedup: streaming_sql.DISTINCT_DELIVERIES,
    streaming.stream_shared_card_alerts: streaming_sql.SHARED_CARD_ALERTS,
    streaming.stream_store_week_revenue: streaming_sql.STORE_WEEK_TOTALS,
    streaming.stream_weekly_category_sales: sales_sql.WEEKLY_CATEGORY_SALES,
}

CORE_JOBS = (
    sales.weekly_category_sales,
    customers.loyal_customer_profile,
    stores.store_week_pivot,
)


@pytest.fixture(scope="module")
def results(run_side_by_side, awkward):
    return run_side_by_side(
        test_job_matches_sql_despite_nulls_repeats_and_hot_keys, awkward
    )


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_sql_despite_nulls_repeats_and_hot_keys(results, awkward, job):
    actual = results[job].result()
    assert actual.num_rows > 0
    assert_same_table(
        actual, connect_duckdb(awkward).sql(REFERENCE_SQL[job]).to_arrow_table()
    )


@pytest.mark.parametrize("job", CORE_JOBS)
def test_core_job_matches_sql_on_small_and_large_datasets(spark, small, large, job):
    for data_dir in (small, large):
        assert (
            assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL[job]) > 0
        )
