"""DuckDB reference queries for the experiment jobs that use no sampling, with default settings."""

from tillroll.plans.stores.sql import STORE_WEEK_REVENUE

MINIMUM_DETECTABLE_EFFECT = f"""
WITH levels AS (
    SELECT store_id, avg(total_rto) AS level
    FROM ({STORE_WEEK_REVENUE})
    GROUP BY store_id
    HAVING count(total_rto) = 10
), areas AS (
    SELECT store_format, subject_code, count(*) AS n_stores, avg(level) AS mean_level,
        stddev_samp(level) AS scatter
    FROM levels JOIN stores USING (store_id)
    WHERE store_format IS NOT NULL AND subject_code IS NOT NULL
    GROUP BY ALL
)
SELECT store_format, subject_code, k, n_stores, mean_level, scatter * sqrt(2 / k) AS std_diff,
    2.8 * std_diff AS mde, CASE WHEN mean_level > 0 THEN mde / mean_level END AS mde_share
FROM (SELECT *, unnest([5, 20, 100]) AS k FROM areas)
WHERE 2 * k <= n_stores
"""

CUSTOMER_VARIANCE_REDUCTION = """
WITH purchases AS (
    SELECT card_no, revenue, txn_date < DATE '2020-02-24' AS is_before
    FROM receipts
    WHERE card_no <> '' AND txn_date BETWEEN DATE '2019-12-16' AND DATE '2020-05-02'
), cards AS (
    SELECT card_no,
        coalesce(sum(revenue) FILTER (is_before), 0)::DECIMAL(28, 2) AS pre_spend,
        coalesce(sum(revenue) FILTER (NOT is_before), 0)::DECIMAL(28, 2) AS spend
    FROM purchases
    GROUP BY card_no
    HAVING count(*) FILTER (is_before) BETWEEN 1 AND 70
)
SELECT *,
    coalesce(covar_pop(pre_spend, spend) OVER () / nullif(var_pop(pre_spend) OVER (), 0), 0)
        AS theta,
    spend - theta * (pre_spend - avg(pre_spend) OVER ()) AS adjusted
FROM cards
"""
