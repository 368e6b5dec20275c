"""DuckDB reference queries for the expected output of the store jobs with default settings."""

_STUDY_STORES = (
    "SELECT store_id FROM stores WHERE store_format = 'D' AND subject_code = 77"
)

RECEIPTS_IN_PERIOD = """
SELECT store_id, txn_date, weekofyear(txn_date)::INT AS week, revenue
FROM receipts
WHERE txn_date >= DATE '2020-02-24' AND txn_date < DATE '2020-05-03'
"""

STUDY_CANDIDATES = f"""
SELECT store_id, count(txn_date) AS n_receipts
FROM ({_STUDY_STORES}) LEFT JOIN ({RECEIPTS_IN_PERIOD}) USING (store_id)
GROUP BY store_id
"""

ACTIVE_STORE_RECEIPTS = f"""
SELECT *
FROM ({RECEIPTS_IN_PERIOD})
WHERE store_id IN ({_STUDY_STORES})
QUALIFY count(DISTINCT week) OVER (PARTITION BY store_id) = 10
"""

STORE_WEEK_REVENUE = f"""
SELECT store_id, week, sum(revenue)::DECIMAL(28, 2) AS total_rto
FROM ({RECEIPTS_IN_PERIOD})
WHERE store_id IS NOT NULL
GROUP BY ALL
"""

STORE_WEEK_PANEL = f"""
SELECT store_id, week, sum(revenue)::DECIMAL(28, 2) AS total_rto
FROM ({ACTIVE_STORE_RECEIPTS})
GROUP BY ALL
"""

NUMERIC_PANEL = (
    f"SELECT store_id, week, total_rto::DOUBLE AS total_rto FROM ({STORE_WEEK_PANEL})"
)

COMPLETE_PANEL = f"""
SELECT * FROM ({STORE_WEEK_PANEL}) QUALIFY count(total_rto) OVER (PARTITION BY store_id) = 10
"""

PANEL_STORES = f"SELECT DISTINCT store_id FROM ({COMPLETE_PANEL})"

_WEEK_COLUMNS = ", ".join(
    f"(max(total_rto) FILTER (week = {week}))::DOUBLE AS w{week}"
    for week in range(9, 19)
)
STORE_WEEK_PIVOT = f"""
SELECT store_id, {_WEEK_COLUMNS}
FROM ({STORE_WEEK_PANEL})
GROUP BY store_id
HAVING count(total_rto) > 0
"""

STORE_WEEK_COVERAGE = f"""
SELECT store_id, active_weeks,
    [number::INT FOR number IN range(9, 19) IF NOT list_contains(weeks, number)] AS missing_weeks,
    CASE WHEN store_format IS DISTINCT FROM 'D' THEN 'other_format'
         WHEN subject_code IS DISTINCT FROM 77 THEN 'other_area'
         WHEN active_weeks < 10 THEN 'missing_weeks'
         WHEN n_amounts < 10 THEN 'null_week'
         ELSE 'eligible' END AS status
FROM (
    SELECT store_id, store_format, subject_code, list(week) AS weeks,
        count(week)::INT AS active_weeks, count(total_rto) AS n_amounts
    FROM stores LEFT JOIN ({STORE_WEEK_REVENUE}) USING (store_id)
    GROUP BY ALL
)
"""

SQUARED_DISTANCES = f"""
WITH panel AS ({COMPLETE_PANEL})
SELECT a.store_id, b.store_id AS other_id,
    sum((a.total_rto - b.total_rto) * (a.total_rto - b.total_rto)) AS square
FROM panel a JOIN panel b ON a.week = b.week AND a.store_id <> b.store_id
GROUP BY ALL
"""

STORE_PAIR_DISTANCES = f"""
SELECT store_id AS store_a, other_id AS store_b, sqrt(square) AS distance
FROM ({SQUARED_DISTANCES})
WHERE store_id < other_id
"""

STORE_NEAREST_NEIGHBOURS = f"""
SELECT store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY square, other_id)::INT AS neighbour_rank,
    other_id AS neighbour_id, sqrt(square) AS distance
FROM ({SQUARED_DISTANCES})
QUALIFY neighbour_rank <= 10
"""

STORE_WEEK_ANOMALIES = """
WITH weekly AS (
    SELECT store_id, date_trunc('week', txn_date)::DATE AS week_start,
        sum(revenue)::DECIMAL(32, 6) AS amount
    FROM receipts
    WHERE revenue IS NOT NULL
    GROUP BY ALL
), history AS (
    SELECT w.*, h.amount AS earlier,
        median(h.amount) OVER (PARTITION BY w.store_id, w.week_start) AS middle
    FROM weekly w JOIN weekly h
        ON h.store_id = w.store_id AND w.week_start - h.week_start BETWEEN 7 AND 56
), levels AS (
    SELECT store_id, week_start, amount, middle, median(abs(earlier - middle)) AS width
    FROM history
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT store_id, week_start, amount::DECIMAL(28, 2) AS revenue, middle::DOUBLE AS baseline,
    width::DOUBLE AS spread, (amount - middle) / width AS score
FROM levels
WHERE width > 0 AND abs(amount - middle) > 5 * width
"""

STORE_TRADING_GAPS = """
SELECT store_id, monday + 7 AS gap_start, next_monday - 7 AS gap_end,
    ((next_monday - monday) // 7 - 1)::INT AS n_weeks
FROM (
    SELECT *, lead(monday) OVER (PARTITION BY store_id ORDER BY monday) AS next_monday
    FROM (SELECT DISTINCT store_id, date_trunc('week', txn_date)::DATE AS monday FROM receipts)
    WHERE store_id IS NOT NULL AND monday IS NOT NULL
)
WHERE next_monday - monday > 7
"""

STORE_CUSTOMERS = """
SELECT DISTINCT store_id, card_no
FROM receipts
WHERE card_no <> '' AND year(txn_date) = 2019 AND store_id IS NOT NULL
"""

STORE_CUSTOMER_OVERLAP = f"""
WITH customers AS (SELECT *, count(*) OVER (PARTITION BY store_id) AS n FROM ({STORE_CUSTOMERS}))
SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM customers a JOIN customers b ON a.card_no = b.card_no AND a.store_id < b.store_id
GROUP BY a.store_id, b.store_id, a.n, b.n
HAVING count(*) >= 3
"""

STORE_CATCHMENT_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([store_a, store_b]) AS here, unnest([store_b, store_a]) AS there
    FROM ({STORE_CUSTOMER_OVERLAP})
    WHERE 10 * n_shared >= n_a + n_b - n_shared
), reached (store_id, other_id) AS (
    SELECT store_id, store_id FROM ({STORE_CUSTOMERS})
    UNION
    SELECT store_id, there FROM reached JOIN links ON here = other_id
)
SELECT store_id, min(other_id) AS group_id, count(*) OVER (PARTITION BY min(other_id)) AS group_size
FROM reached
GROUP BY store_id
"""
