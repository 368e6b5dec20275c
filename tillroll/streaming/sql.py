"""DuckDB reference queries for the streaming jobs' expected output once all input is processed."""

from tillroll.plans.customers.sql import (
    FAVOURITE_STORES,
    FAVOURITE_WEEKDAYS,
    LOYALTY_VISITS,
)

STORE_WEEK_TOTALS = """
SELECT store_id, date_trunc('week', txn_date)::DATE AS week_start, store_format, subject_code,
    count(*) AS n_receipts, sum(revenue)::DECIMAL(28, 2) AS total_rto
FROM receipts JOIN stores USING (store_id)
WHERE txn_date IS NOT NULL
GROUP BY ALL
"""

PILOT_DAILY_REVENUE = """
SELECT pilot_id, txn_date, count(DISTINCT store_id) AS n_stores, count(*) AS n_receipts,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM receipts
JOIN (SELECT DISTINCT * FROM pilot_stores) USING (store_id)
JOIN pilots USING (pilot_id)
WHERE txn_date >= start_date AND (end_date IS NULL OR txn_date <= end_date)
GROUP BY ALL
"""

RUNNING_CARD_PROFILES = f"""
SELECT *
FROM (
    SELECT card_no AS zloyid, count(DISTINCT month)::INT AS active_months,
        count(DISTINCT month) = 12 AS is_loyal, sum(revenue)::DECIMAL(28, 2) AS total_rto,
        count(txn_id) AS total_traffic, count(DISTINCT plant) AS n_plants
    FROM ({LOYALTY_VISITS})
    GROUP BY card_no
)
JOIN ({FAVOURITE_STORES}) USING (zloyid)
JOIN ({FAVOURITE_WEEKDAYS}) USING (zloyid)
"""

SHARED_CARD_ALERTS = """
WITH seen AS (
    SELECT card_no, txn_date, store_id FROM receipts WHERE card_no <> '' AND store_id IS NOT NULL
), windows AS (
    SELECT card_no, window_end, window_end - unnest(range(7))::INT AS txn_date
    FROM (SELECT DISTINCT card_no, txn_date AS window_end FROM seen)
)
SELECT card_no, window_end, count(DISTINCT store_id) AS n_stores, count(*) AS n_receipts
FROM windows JOIN seen USING (card_no, txn_date)
GROUP BY ALL
HAVING count(DISTINCT store_id) >= 4
"""

DISTINCT_DELIVERIES = """
SELECT DISTINCT txn_id, txn_date, store_id, card_no, revenue FROM receipts WHERE txn_id IS NOT NULL
"""
