"""DuckDB reference queries for the customer jobs with their default settings."""

_CARD_RECEIPTS = "(SELECT * FROM receipts WHERE card_no <> '' AND txn_date IS NOT NULL)"
_CARD_RECEIPTS_2019 = (
    "(SELECT * FROM receipts WHERE card_no <> '' AND year(txn_date) = 2019)"
)

LOYALTY_VISITS = f"""
SELECT card_no, txn_date, txn_id, month(txn_date)::INT AS month,
    (dayofweek(txn_date) + 1)::INT AS weekday, revenue, region_name, store_id AS plant
FROM {_CARD_RECEIPTS_2019} JOIN stores USING (store_id)
WHERE store_format = 'D'
"""

LOYAL_CARDS = f"""
SELECT card_no FROM ({LOYALTY_VISITS}) GROUP BY card_no HAVING count(DISTINCT month) = 12
"""

LOYAL_CUSTOMER_RECEIPTS = (
    f"SELECT * FROM ({LOYALTY_VISITS}) WHERE card_no IN ({LOYAL_CARDS})"
)

CUSTOMER_STORE_RANKING = f"""
SELECT card_no, plant AS store_id, count(txn_id) AS visit_cnt,
    row_number() OVER (PARTITION BY card_no ORDER BY count(txn_id) DESC, plant)::INT AS store_rank
FROM ({LOYALTY_VISITS})
GROUP BY card_no, plant
"""

WEEKDAY_VISIT_COUNTS = f"""
SELECT card_no, weekday, count(txn_id) AS visit_cnt FROM ({LOYALTY_VISITS}) GROUP BY ALL
"""

WEEKDAY_RANKING = f"""
SELECT *,
    row_number() OVER (PARTITION BY card_no ORDER BY visit_cnt DESC, weekday)::INT AS value_rank
FROM ({WEEKDAY_VISIT_COUNTS})
"""

FAVOURITE_STORES = f"""
SELECT card_no AS zloyid, store_id AS most_freq_plant
FROM ({CUSTOMER_STORE_RANKING})
WHERE store_rank = 1
"""

FAVOURITE_WEEKDAYS = f"""
SELECT card_no AS zloyid, weekday AS most_freq_weekday FROM ({WEEKDAY_RANKING}) WHERE value_rank = 1
"""

_AVERAGES = """
    sum(revenue) / nullif(count(txn_id), 0) AS avg_check,
    sum(revenue) / 12 AS avg_monthly_rto,
    count(txn_id) / 12 AS avg_monthly_traffic
"""

CUSTOMER_METRICS = f"""
SELECT card_no AS zloyid, sum(revenue)::DECIMAL(28, 2) AS total_rto, count(txn_id) AS total_traffic,
    count(DISTINCT plant) AS n_plants, {_AVERAGES}, count(DISTINCT region_name) AS n_regions
FROM ({LOYAL_CUSTOMER_RECEIPTS})
GROUP BY card_no
"""

LOYAL_CUSTOMER_PROFILE = f"""
SELECT *
FROM ({CUSTOMER_METRICS})
JOIN ({FAVOURITE_STORES}) USING (zloyid)
JOIN ({FAVOURITE_WEEKDAYS}) USING (zloyid)
"""

STORE_AVERAGES = f"SELECT plant, {_AVERAGES} FROM ({LOYALTY_VISITS}) GROUP BY plant"

_VISIT_TOTALS = """
    count(DISTINCT card_no) AS n_cards, count(txn_id) AS n_visits,
    sum(revenue)::DECIMAL(28, 2) AS revenue
"""
VISITS_BY_MONTH = (
    f"SELECT month, {_VISIT_TOTALS} FROM ({LOYALTY_VISITS}) GROUP BY month"
)
VISITS_BY_WEEKDAY = (
    f"SELECT weekday, {_VISIT_TOTALS} FROM ({LOYALTY_VISITS}) GROUP BY weekday"
)

ROLLING_LOYAL_PROFILES = f"""
WITH windowed AS (
    SELECT *, (date_trunc('month', txn_date) + to_months(unnest(range(12))))::DATE AS last_month
    FROM {_CARD_RECEIPTS} JOIN stores USING (store_id)
    WHERE store_format = 'D'
), favourites AS (
    SELECT card_no, last_month, store_id AS most_freq_plant
    FROM windowed
    GROUP BY card_no, last_month, store_id
    QUALIFY row_number()
        OVER (PARTITION BY card_no, last_month ORDER BY count(txn_id) DESC, store_id) = 1
)
SELECT card_no AS zloyid, last_month, sum(revenue)::DECIMAL(28, 2) AS total_rto,
    count(txn_id) AS total_traffic, count(DISTINCT store_id) AS n_plants, most_freq_plant
FROM windowed JOIN favourites USING (card_no, last_month)
GROUP BY ALL
HAVING count(DISTINCT month(txn_date)) = 12
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT card_no, (DATE '2020-01-01' - max(txn_date))::INT AS recency_days,
        count(txn_id) AS frequency, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS spend
    FROM {_CARD_RECEIPTS_2019}
    GROUP BY card_no
)
"""

COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT *, date_trunc('month', min(txn_date) OVER (PARTITION BY card_no))::DATE AS cohort
    FROM {_CARD_RECEIPTS}
), cohorts AS (
    SELECT cohort, count(DISTINCT card_no) AS cohort_size,
        date_diff('month', cohort, (SELECT max(txn_date) FROM purchases)) AS age
    FROM purchases
    GROUP BY cohort
), grid AS (
    SELECT cohort, unnest(range(age + 1))::INT AS months_since, cohort_size FROM cohorts
)
SELECT g.cohort, months_since, cohort_size, count(DISTINCT card_no) AS n_active,
    count(DISTINCT card_no) / cohort_size AS retention,
    coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
FROM grid g
LEFT JOIN purchases p
    ON p.cohort = g.cohort AND date_diff('month', p.cohort, txn_date) = months_since
GROUP BY g.cohort, months_since, cohort_size
"""

CUSTOMER_MONTHLY_FLOW = f"""
WITH active AS (
    SELECT *, month = min(month) OVER (PARTITION BY store_id, card_no) AS is_first
    FROM (
        SELECT DISTINCT store_id, card_no, date_trunc('month', txn_date)::DATE AS month
        FROM {_CARD_RECEIPTS}
        WHERE store_id IS NOT NULL
    )
), carried AS (
    SELECT store_id, card_no, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active
    FROM active
)
SELECT store_id, month,
    count(*) FILTER (is_first) AS n_new,
    count(*) FILTER (NOT is_first AND was_active) AS n_kept,
    count(*) FILTER (NOT is_first AND was_active IS NULL) AS n_back,
    count(*) FILTER (is_first IS NULL) AS n_lost
FROM active FULL JOIN carried USING (store_id, card_no, month)
WHERE month <= (SELECT max(month) FROM active)
GROUP BY ALL
"""

CUSTOMER_VISIT_RHYTHM = f"""
WITH gaps AS (
    SELECT card_no, txn_date - lag(txn_date) OVER (PARTITION BY card_no ORDER BY txn_date) AS gap
    FROM (SELECT DISTINCT card_no, txn_date FROM {_CARD_RECEIPTS})
), months AS (
    SELECT card_no, number - row_number() OVER (PARTITION BY card_no ORDER BY number) AS run
    FROM (SELECT DISTINCT card_no, year(txn_date) * 12 + month(txn_date) AS number FROM {_CARD_RECEIPTS})
), streaks AS (
    SELECT card_no, max(n_months)::INT AS longest_streak
    FROM (SELECT card_no, run, count(*) AS n_months FROM months GROUP BY ALL)
    GROUP BY card_no
)
SELECT card_no, count(*) AS n_days, median(gap) AS median_gap, max(gap)::INT AS max_gap,
    longest_streak
FROM gaps JOIN streaks USING (card_no)
GROUP BY ALL
"""

CUSTOMER_FAVOURITE_CATEGORY = f"""
SELECT card_no, category_l2 AS most_freq_category, count(*) AS n_lines,
    count(*) / sum(count(*)) OVER card AS share
FROM {_CARD_RECEIPTS_2019} JOIN receipt_lines USING (txn_id) LEFT JOIN products USING (product_id)
GROUP BY card_no, category_l2
WINDOW card AS (PARTITION BY card_no)
QUALIFY row_number() OVER (card ORDER BY count(*) DESC, category_l2 NULLS LAST) = 1
"""

FAVOURITE_STORE_MIGRATION = f"""
WITH favourites AS (
    SELECT card_no, month(txn_date) <= 6 AS is_early, store_id,
        sum(sum(revenue)) OVER half AS spend
    FROM {_CARD_RECEIPTS_2019}
    WHERE txn_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY card_no, is_early, store_id
    WINDOW half AS (PARTITION BY card_no, is_early)
    QUALIFY row_number() OVER (half ORDER BY count(*) DESC, store_id) = 1
)
SELECT early.store_id AS from_store, late.store_id AS to_store, count(*) AS n_cards,
    coalesce(sum(early.spend), 0)::DECIMAL(28, 2) AS spend_before,
    coalesce(sum(late.spend), 0)::DECIMAL(28, 2) AS spend_after
FROM (FROM favourites WHERE is_early) early
FULL JOIN (FROM favourites WHERE NOT is_early) late USING (card_no)
GROUP BY ALL
"""
