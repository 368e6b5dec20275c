"""DuckDB reference queries for the sales jobs with their default parameters."""

_IN_PERIOD = "BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'"
_IS_KEYWORD = "coalesce(contains(lower(category_l4), 'попкорн'), false)"
_CHANNEL = (
    "CASE store_format WHEN 'S' THEN 'Offline' WHEN 'O' THEN 'Online' END AS shop_type"
)

_LOYALTY_LINES = """
FROM receipt_lines l
JOIN receipts r ON r.txn_id = l.txn_id AND r.card_no <> ''
JOIN stores s ON s.store_id = l.store_id
JOIN products p ON p.product_id = l.product_id
"""
_BOTH_IN_PERIOD = f"l.txn_date {_IN_PERIOD} AND r.txn_date {_IN_PERIOD}"
_IN_REPORT = f"{_BOTH_IN_PERIOD} AND store_format IN ('S', 'O') AND {_IS_KEYWORD}"
_REPORT_DIMENSIONS = f"{_CHANNEL}, l.store_id AS plant, category_l2 AS ui2_name"
_MEASURES = """
    sum(l.revenue)::DECIMAL(28, 2) AS total_rto,
    count(DISTINCT l.product_id) AS total_traffic,
    sum(l.revenue - l.cost)::DECIMAL(31, 4) AS front_marginality
"""
_REPORT_LINE_COLUMNS = f"""
    l.txn_id, card_no AS zloyid, r.txn_date, weekofyear(r.txn_date)::INT AS week, {_CHANNEL},
    l.store_id AS plant, l.product_id, category_l2 AS ui2_name, l.revenue,
    (l.revenue - l.cost)::DECIMAL(21, 4) AS margin
"""
_PERIOD_LINES = f"(SELECT *, 1 AS line FROM receipt_lines WHERE txn_date {_IN_PERIOD})"
_LINE_TOTALS = "count(line) AS n_lines, sum(revenue)::DECIMAL(28, 2) AS revenue"

WEEKLY_CATEGORY_SALES = f"""
SELECT {_REPORT_DIMENSIONS}, weekofyear(r.txn_date)::INT AS week, {_MEASURES}
{_LOYALTY_LINES}
WHERE {_IN_REPORT}
GROUP BY ALL
"""

KEYWORD_SALES_BATCH = f"""
SELECT keyword, {_REPORT_DIMENSIONS}, weekofyear(r.txn_date)::INT AS week, {_MEASURES}
{_LOYALTY_LINES}
JOIN (VALUES ('попкорн'), ('чипсы'), ('сыр'), ('кофе')) AS words (keyword)
    ON contains(lower(category_l4), keyword)
WHERE {_BOTH_IN_PERIOD} AND store_format IN ('S', 'O')
GROUP BY ALL
"""

LOYALTY_SALES_LINES = (
    f"SELECT {_REPORT_LINE_COLUMNS} {_LOYALTY_LINES} WHERE {_BOTH_IN_PERIOD}"
)

WEEKLY_SALES_HISTORY = f"""
SELECT {_REPORT_DIMENSIONS}, date_trunc('week', r.txn_date)::DATE AS week_start, {_MEASURES}
{_LOYALTY_LINES}
WHERE l.txn_date IS NOT NULL AND r.txn_date IS NOT NULL AND store_format IN ('S', 'O')
GROUP BY ALL
"""

SALES_ROLLUP = """
SELECT (3 - grouping(store_format) - grouping(region_name) - grouping(category_l2))::INT AS depth,
    store_format, region_name, category_l2,
    sum(revenue)::DECIMAL(28, 2) AS revenue,
    sum(l.revenue - cost)::DECIMAL(31, 4) AS margin,
    count(DISTINCT txn_id) AS n_receipts,
    count(DISTINCT l.product_id) AS n_products
FROM receipt_lines l LEFT JOIN stores USING (store_id) LEFT JOIN products USING (product_id)
GROUP BY ROLLUP (store_format, region_name, category_l2)
"""

CATEGORY_WEEKLY_GROWTH = """
WITH weekly AS (
    SELECT store_id, category_l2, date_trunc('week', txn_date)::DATE AS week_start,
        sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM receipt_lines JOIN products USING (product_id)
    WHERE txn_date IS NOT NULL AND store_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, p.revenue AS prev_week, y.revenue AS prev_year,
    CASE WHEN p.revenue > 0 THEN w.revenue / p.revenue - 1 END AS week_growth,
    CASE WHEN y.revenue > 0 THEN w.revenue / y.revenue - 1 END AS year_growth
FROM weekly w
LEFT JOIN weekly p ON p.store_id = w.store_id AND p.week_start = w.week_start - 7
    AND p.category_l2 IS NOT DISTINCT FROM w.category_l2
LEFT JOIN weekly y ON y.store_id = w.store_id AND y.week_start = w.week_start - 364
    AND y.category_l2 IS NOT DISTINCT FROM w.category_l2
"""

LIKE_FOR_LIKE_GROWTH = """
WITH monthly AS (
    SELECT store_id, region_name, date_trunc('month', txn_date)::DATE AS month,
        sum(coalesce(revenue, 0)) AS amount
    FROM receipts JOIN stores USING (store_id)
    GROUP BY ALL
)
SELECT m.region_name, m.month, count(*) AS n_stores,
    sum(m.amount)::DECIMAL(28, 2) AS revenue,
    sum(y.amount)::DECIMAL(28, 2) AS revenue_year_ago,
    CASE WHEN sum(y.amount) > 0 THEN sum(m.amount) / sum(y.amount) - 1 END AS growth
FROM monthly m JOIN monthly y ON y.store_id = m.store_id AND y.month = m.month - INTERVAL 1 YEAR
GROUP BY ALL
"""

LOYALTY_SHARE_WEEKLY = """
SELECT *, CASE WHEN revenue > 0 THEN card_revenue / revenue END AS card_share
FROM (
    SELECT store_format, region_name, date_trunc('week', txn_date)::DATE AS week_start,
        count(*) AS n_receipts,
        count(nullif(card_no, '')) AS n_card_receipts,
        count(DISTINCT nullif(card_no, '')) AS n_cards,
        coalesce(sum(r.revenue), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(r.revenue) FILTER (card_no <> ''), 0)::DECIMAL(28, 2) AS card_revenue
    FROM receipts r JOIN stores USING (store_id)
    WHERE txn_date IS NOT NULL
    GROUP BY ALL
)
"""

TOP_PRODUCTS_PER_STORE = """
WITH sales AS (
    SELECT store_id, date_trunc('month', txn_date)::DATE AS month, product_id,
        sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM receipt_lines
    WHERE txn_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
        AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, month,
    row_number() OVER (shelf ORDER BY revenue DESC, product_id)::INT AS product_rank,
    product_id, revenue,
    CASE WHEN sum(revenue) OVER shelf > 0 THEN revenue / sum(revenue) OVER shelf END AS share
FROM sales
WINDOW shelf AS (PARTITION BY store_id, month)
QUALIFY product_rank <= 10
"""

PRODUCT_ABC_CLASSES = """
WITH sales AS (
    SELECT store_id, product_id, sum(l.revenue)::DECIMAL(28, 2) AS revenue,
        sum(l.revenue - cost)::DECIMAL(31, 4) AS margin
    FROM receipt_lines l
    WHERE year(txn_date) = 2019 AND store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(l.revenue) > 0
), running AS (
    SELECT *,
        sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS so_far,
        sum(revenue) OVER (PARTITION BY store_id) AS whole
    FROM sales
)
SELECT store_id, product_id, revenue, margin, so_far / whole AS cum_share,
    CASE WHEN so_far - revenue < 0.80 * whole THEN 'A'
         WHEN so_far - revenue < 0.95 * whole THEN 'B'
         ELSE 'C' END AS abc_class
FROM running
"""

CHECK_SIZE_HISTOGRAM = """
WITH checks AS (
    SELECT store_format, (revenue::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM receipts JOIN stores USING (store_id)
    WHERE revenue IS NOT NULL
), spans AS (
    SELECT store_format, count(*) AS size,
        min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
        if(min(cents) = max(cents), 100, max(cents) - min(cents)) AS extent
    FROM checks
    GROUP BY ALL
), counts AS (
    SELECT c.store_format, least((cents - low) * 50 // extent, 49) AS bin, count(*) AS n
    FROM checks c JOIN spans s ON s.store_format IS NOT DISTINCT FROM c.store_format
    GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(50))::INT AS bin FROM spans
)
SELECT b.store_format, b.bin,
    (low + b.bin * extent / 50) / 100 AS lo,
    (low + (b.bin + 1) * extent / 50) / 100 AS hi,
    coalesce(c.n, 0) AS n,
    coalesce(c.n, 0) / (size * extent / 5000) AS density
FROM bins b
LEFT JOIN counts c ON c.store_format IS NOT DISTINCT FROM b.store_format AND c.bin = b.bin
"""

KEYWORD_BASKET_ATTACHMENT = f"""
WITH lines AS (
    SELECT txn_id, category_l2, {_IS_KEYWORD} AS is_keyword
    FROM {_PERIOD_LINES} JOIN products USING (product_id)
    WHERE txn_id IS NOT NULL
), counts AS (
    SELECT category_l2, count(DISTINCT txn_id) AS n_baskets,
        count(DISTINCT txn_id) FILTER (txn_id IN (SELECT txn_id FROM lines WHERE is_keyword))
            AS n_with_keyword
    FROM lines
    WHERE NOT is_keyword
    GROUP BY category_l2
)
SELECT *,
    n_with_keyword / (SELECT nullif(count(DISTINCT txn_id), 0) FROM lines WHERE is_keyword)
        AS attach_rate,
    n_with_keyword / (SELECT nullif(count(DISTINCT txn_id), 0) FROM lines WHERE is_keyword)
        / (n_baskets / (SELECT count(DISTINCT txn_id) FROM lines)) AS lift
FROM counts
"""

PRODUCT_PAIR_AFFINITY = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT txn_id, product_id FROM receipt_lines)
    WHERE txn_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
        a.n AS n_a, b.n AS n_b
    FROM contents a JOIN contents b ON a.txn_id = b.txn_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, n_both / n_a AS confidence,
    n_both * (SELECT count(DISTINCT txn_id) FROM contents) / (n_a * n_b) AS lift
FROM pairs
WHERE n_both >= 5
"""

FREQUENT_CATEGORY_SETS = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT txn_id, lower(category_l4) AS category
    FROM receipt_lines JOIN products USING (product_id)
    WHERE txn_id IS NOT NULL AND category_l4 <> ''
), baskets AS (
    SELECT count(DISTINCT txn_id) AS n FROM contents
), found (txn_id, categories) AS (
    SELECT txn_id, [category] FROM contents
    UNION ALL
    SELECT txn_id, list_append(categories, category)
    FROM found JOIN contents USING (txn_id)
    WHERE category > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, category)
        >= (SELECT greatest(5, n / 1000) FROM baskets)
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS n_baskets,
    count(*) / (SELECT n FROM baskets) AS support
FROM found
WHERE len(categories) > 1
GROUP BY categories
"""

KEYWORD_TRIAL_AND_REPEAT = f"""
WITH days AS (
    SELECT card_no, r.txn_date AS day, min(r.txn_date) OVER (PARTITION BY card_no) AS first_day
    FROM receipts r JOIN receipt_lines USING (txn_id) JOIN products USING (product_id)
    WHERE card_no <> '' AND r.txn_date IS NOT NULL AND {_IS_KEYWORD}
), repeaters AS (
    SELECT card_no FROM days WHERE day - first_day BETWEEN 1 AND 28
)
SELECT date_trunc('week', day)::DATE AS week_start,
    count(DISTINCT card_no) AS n_buyers,
    count(DISTINCT card_no) FILTER (day = first_day) AS n_new,
    count(DISTINCT card_no) FILTER (day = first_day AND card_no IN (FROM repeaters)) AS n_repeated
FROM days
GROUP BY week_start
"""

LINES_IN_PERIOD = (
    f"SELECT txn_id, store_id, product_id, revenue, cost FROM {_PERIOD_LINES}"
)

LOYALTY_RECEIPTS = f"""
SELECT txn_id, txn_date FROM receipts WHERE card_no <> '' AND txn_date {_IN_PERIOD}
"""

REPORT_STORES = f"""
SELECT store_id, store_format, {_LINE_TOTALS}
FROM stores LEFT JOIN {_PERIOD_LINES} USING (store_id)
WHERE store_format IN ('S', 'O')
GROUP BY ALL
"""

REPORT_PRODUCTS = f"""
SELECT product_id, category_l2, {_LINE_TOTALS}
FROM products LEFT JOIN {_PERIOD_LINES} USING (product_id)
WHERE {_IS_KEYWORD}
GROUP BY ALL
"""

KEYWORD_COVERAGE = f"""
SELECT category_l4, {_LINE_TOTALS}, {_IS_KEYWORD} AS matches
FROM {_PERIOD_LINES} JOIN products USING (product_id)
GROUP BY ALL
"""

SALES_BY_CHANNEL = f"""
SELECT {_CHANNEL}, {_LINE_TOTALS} FROM {_PERIOD_LINES} JOIN stores USING (store_id) GROUP BY ALL
"""

SALES_BY_ISO_WEEK = f"""
SELECT weekofyear(txn_date)::INT AS week, {_LINE_TOTALS} FROM {_PERIOD_LINES} GROUP BY ALL
"""

PRODUCT_MARGINS = f"""
SELECT product_id, sum(l.revenue)::DECIMAL(28, 2) AS revenue,
    sum(l.revenue - cost)::DECIMAL(31, 4) AS margin,
    count(*) FILTER (l.revenue IS NULL OR cost IS NULL) AS n_without_margin
FROM {_PERIOD_LINES} l
GROUP BY ALL
"""

KEYWORD_PURCHASES = f"""
SELECT l.txn_id, r.txn_date, l.store_id, store_format, l.product_id, category_l2, l.revenue, cost
{_LOYALTY_LINES}
WHERE {_IN_REPORT}
"""

KEYWORD_REPORT_LINES = (
    f"SELECT {_REPORT_LINE_COLUMNS} {_LOYALTY_LINES} WHERE {_IN_REPORT}"
)
