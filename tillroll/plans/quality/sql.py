"""DuckDB reference queries for the data quality jobs with their default settings."""

ALL_RECEIPTS = (
    "SELECT txn_id, txn_date, store_id, card_no, revenue, loaded_at FROM receipts"
)

LATEST_RECEIPTS = f"""
{ALL_RECEIPTS}
WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY txn_id
    ORDER BY loaded_at DESC, revenue DESC NULLS LAST, card_no DESC NULLS LAST,
        txn_date DESC NULLS LAST, store_id DESC NULLS LAST
) = 1
"""

RECEIPT_STATUS_COUNTS = """
WITH faults AS (
    SELECT r.*,
        CASE WHEN txn_id IS NULL THEN 'no_id'
             WHEN txn_date IS NULL THEN 'no_date'
             WHEN s.store_id IS NULL THEN 'unknown_store'
             WHEN revenue IS NULL THEN 'no_revenue' END AS fault
    FROM receipts r LEFT JOIN stores s ON s.store_id = r.store_id
), checked AS (
    SELECT *,
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN count(DISTINCT (txn_date, store_id, card_no, revenue)) OVER receipt > 1
                THEN 'conflict'
             WHEN row_number() OVER (receipt ORDER BY loaded_at) = 1 THEN 'clean'
             ELSE 'repeat' END AS status
    FROM faults
    WINDOW receipt AS (PARTITION BY txn_id, fault)
)
SELECT loaded_at::DATE AS load_date, status, count(*) AS n_rows,
    sum(revenue)::DECIMAL(28, 2) AS revenue
FROM checked
GROUP BY ALL
"""

RECEIPT_LINE_RECONCILIATION = """
WITH headers AS (
    SELECT txn_id, count(*) AS n, sum(revenue)::DECIMAL(28, 2) AS amount FROM receipts GROUP BY ALL
), lines AS (
    SELECT txn_id, count(*) AS n, sum(revenue)::DECIMAL(28, 2) AS amount,
        count(line_no) - count(DISTINCT line_no) AS n_repeats
    FROM receipt_lines
    GROUP BY ALL
)
SELECT txn_id,
    CASE WHEN h.n IS NULL THEN 'no_header'
         WHEN l.n IS NULL THEN 'no_lines'
         WHEN h.n > 1 THEN 'repeated_header'
         WHEN n_repeats > 0 THEN 'repeated_line'
         WHEN h.amount IS NULL OR l.amount IS NULL THEN 'no_amount'
         WHEN h.amount <> l.amount THEN 'amount_differs' END AS problem,
    coalesce(h.n, 0) AS n_headers, coalesce(l.n, 0) AS n_lines,
    h.amount AS header_revenue, l.amount AS line_revenue
FROM headers h FULL JOIN lines l USING (txn_id)
WHERE txn_id IS NOT NULL AND problem IS NOT NULL
"""

SALES_JOIN_AUDIT = """
WITH in_period AS (
    SELECT * FROM receipts WHERE txn_date BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
), outcomes AS (
    SELECT l.revenue,
        CASE WHEN p.product_id IS NULL THEN 'unknown_product'
             WHEN contains(lower(category_l4), 'попкорн') IS NOT TRUE THEN 'other_product'
             WHEN s.store_id IS NULL THEN 'unknown_store'
             WHEN (store_format IN ('S', 'O')) IS NOT TRUE THEN 'other_format'
             WHEN NOT EXISTS (FROM receipts WHERE txn_id = l.txn_id) THEN 'no_header'
             WHEN NOT EXISTS (FROM in_period WHERE txn_id = l.txn_id) THEN 'header_outside'
             ELSE CASE (SELECT count(*) FROM in_period WHERE txn_id = l.txn_id AND card_no <> '')
                WHEN 0 THEN 'no_card' WHEN 1 THEN 'counted' ELSE 'multiplied' END
        END AS outcome
    FROM receipt_lines l
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN stores s ON s.store_id = l.store_id
    WHERE txn_date BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
)
SELECT outcome, count(*) AS n_lines, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM outcomes
GROUP BY outcome
"""

LATE_ARRIVAL_REPORT = """
WITH weeks AS (
    SELECT *, date_trunc('week', txn_date)::DATE AS week_start,
        loaded_at >= week_start + INTERVAL 8 DAY AS is_late
    FROM receipts
    WHERE txn_date IS NOT NULL
)
SELECT store_id, week_start, count(*) AS n_rows, count(*) FILTER (is_late) AS n_late,
    coalesce(sum(weeks.revenue), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(weeks.revenue) FILTER (is_late), 0)::DECIMAL(28, 2) AS late_revenue,
    max(loaded_at::DATE - txn_date)::INT AS max_delay_days
FROM weeks
GROUP BY ALL
"""

MISSING_COST_MARGIN = """
WITH lines AS (
    SELECT *, revenue - cost AS line_margin, if(cost IS NULL, 0, coalesce(revenue, 0)) AS costed
    FROM receipt_lines JOIN products USING (product_id)
    WHERE txn_date BETWEEN DATE '2019-11-04' AND DATE '2019-12-08'
), rated AS (
    SELECT *, coalesce(revenue, 0) - costed AS uncosted,
        CASE WHEN sum(costed) OVER product > 0
                THEN sum(line_margin) OVER product / sum(costed) OVER product
             WHEN sum(costed) OVER category > 0
                THEN sum(line_margin) OVER category / sum(costed) OVER category END AS rate
    FROM lines
    WINDOW product AS (PARTITION BY product_id), category AS (PARTITION BY category_l2)
)
SELECT category_l2, date_trunc('week', txn_date)::DATE AS week_start,
    sum(line_margin)::DECIMAL(31, 4) AS margin,
    sum(costed)::DECIMAL(28, 2) AS costed_revenue,
    sum(uncosted)::DECIMAL(28, 2) AS uncosted_revenue,
    sum(uncosted * rate) AS missing_margin
FROM rated
GROUP BY ALL
"""
