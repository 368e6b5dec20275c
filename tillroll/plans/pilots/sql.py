"""DuckDB reference queries for the pilot jobs without random sampling, at default parameters."""

from tillroll.plans.stores.sql import (
    COMPLETE_PANEL,
    PANEL_STORES,
    SQUARED_DISTANCES,
    STORE_WEEK_PANEL,
)

PILOT_CONTROL_POOL = f"""
WITH periods AS (
    SELECT pilot_id, start_date, coalesce(end_date, DATE 'infinity') AS end_date FROM pilots
), pools AS (
    SELECT *
    FROM (SELECT *, unnest((SELECT list(store_id) FROM ({PANEL_STORES}))) AS store_id FROM periods)
    ANTI JOIN pilot_stores USING (pilot_id, store_id)
)
SELECT pilot_id, store_id, EXISTS (
    SELECT 1
    FROM pilot_stores listed JOIN periods other USING (pilot_id)
    WHERE listed.store_id = pools.store_id
        AND other.start_date <= least(other.end_date, pools.end_date)
        AND pools.start_date <= least(other.end_date, pools.end_date)
) AS busy
FROM pools
"""

PILOT_POOL_DIFFERENCE = f"""
WITH panel AS (
    SELECT * FROM ({STORE_WEEK_PANEL}) QUALIFY count(total_rto) OVER (PARTITION BY store_id) > 0
), tests AS (
    SELECT pilot_id, list(DISTINCT store_id) AS members
    FROM pilot_stores SEMI JOIN panel USING (store_id)
    GROUP BY pilot_id
), levels AS (
    SELECT pilot_id, len(members) AS n_test,
        (SELECT count(DISTINCT store_id) FROM panel WHERE store_id NOT IN members) AS n_pool,
        (SELECT avg(mean) FROM (
            SELECT avg(total_rto) AS mean FROM panel WHERE store_id IN members GROUP BY week
        )) AS test_level,
        (SELECT avg(mean) FROM (
            SELECT avg(total_rto) AS mean FROM panel WHERE store_id NOT IN members GROUP BY week
        )) AS pool_level
    FROM tests
)
SELECT *, test_level - pool_level AS diff FROM levels
"""

PILOT_MATCHED_CONTROLS = f"""
WITH RECURSIVE distances AS MATERIALIZED (
    {SQUARED_DISTANCES}
), turns (pilot_id, members, used) AS (
    SELECT pilot_id, list_sort(list(DISTINCT store_id)), list_sort(list(DISTINCT store_id))
    FROM pilot_stores
    WHERE store_id IN ({PANEL_STORES})
    GROUP BY pilot_id
    UNION ALL
    SELECT pilot_id, members, list_append(used, first(other_id ORDER BY square, other_id))
    FROM (SELECT *, members[len(used) - len(members) + 1] AS chooser FROM turns)
    LEFT JOIN distances ON store_id = chooser AND NOT list_contains(used, other_id)
    WHERE chooser IS NOT NULL
    GROUP BY pilot_id, members, used
), pairs AS (
    SELECT pilot_id, members[len(used) - len(members)] AS store_id, used[-1] AS other_id
    FROM turns
    WHERE len(used) > len(members)
)
SELECT pilot_id, store_id, other_id AS control_id, sqrt(square) AS distance
FROM pairs LEFT JOIN distances USING (store_id, other_id)
"""

PILOT_MATCH_BALANCE = f"""
WITH pairs AS MATERIALIZED ({PILOT_MATCHED_CONTROLS}), panel AS ({COMPLETE_PANEL}), arms AS (
    SELECT pilot_id, list(store_id) AS members, list(control_id) AS controls
    FROM pairs
    GROUP BY pilot_id
)
SELECT pilot_id, week,
    avg(total_rto) FILTER (list_contains(members, store_id)) AS test_mean,
    avg(total_rto) FILTER (list_contains(controls, store_id)) AS control_mean,
    avg(total_rto) FILTER (NOT list_contains(members, store_id)) AS pool_mean
FROM (SELECT *, unnest(range(9, 19))::INT AS week FROM arms) JOIN panel USING (week)
GROUP BY ALL
"""

PILOT_EFFECT = f"""
WITH seats AS (
    SELECT pilot_id, start_date, end_date, store_id AS pair,
        unnest([store_id, control_id]) AS seat, unnest([1, -1]) AS sign
    FROM ({PILOT_MATCHED_CONTROLS}) JOIN pilots USING (pilot_id)
    WHERE start_date <= end_date AND control_id IS NOT NULL
), changes AS (
    SELECT pilot_id, pair, sign,
        coalesce(sum(revenue) FILTER (txn_date BETWEEN start_date AND end_date), 0)
            / (end_date - start_date + 1)
        - sum(revenue) FILTER (txn_date BETWEEN DATE '2020-02-24' AND DATE '2020-05-02') / 69
            AS change
    FROM seats JOIN receipts ON store_id = seat
    GROUP BY pilot_id, pair, sign, start_date, end_date
)
SELECT pilot_id, count(*) AS n_pairs, avg(gap) AS effect,
    stddev_samp(gap) / sqrt(count(*)) AS std_error
FROM (SELECT pilot_id, pair, sum(sign * change) AS gap FROM changes GROUP BY ALL)
GROUP BY pilot_id
"""

PILOT_SPILLOVER_RISK = f"""
WITH customers AS (
    SELECT store_id, card_no,
        count(store_id) OVER (PARTITION BY card_no) > 10 OR trim(card_no, ' ') = '' AS communal
    FROM receipts
    WHERE card_no <> '' AND txn_date BETWEEN DATE '2020-02-24' AND DATE '2020-05-02'
    GROUP BY store_id, card_no
)
SELECT pilot_id, p.store_id, control_id, count(*) FILTER (NOT c.communal) AS n_control_cards,
    count(*) FILTER (NOT t.communal) AS n_shared, count(*) FILTER (t.communal) AS n_communal,
    n_shared / nullif(n_control_cards, 0) AS exposure
FROM ({PILOT_MATCHED_CONTROLS}) p
LEFT JOIN customers c ON c.store_id = control_id
LEFT JOIN customers t ON t.store_id = p.store_id AND t.card_no = c.card_no
WHERE control_id IS NOT NULL
GROUP BY ALL
"""
