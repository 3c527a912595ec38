-- Active wallets over the last 1, 7 and 30 days.
WITH sent AS (SELECT DISTINCT from_address, block_time::DATE AS day FROM wallet_txs),
dates AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM sent
)
SELECT
    activity_date,
    count(DISTINCT from_address) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT from_address) FILTER (day >= activity_date - 6) AS active_7d,
    count(DISTINCT from_address) AS active_30d,
    ((20000 * active_1d + active_30d) // nullif(2 * active_30d, 0) / 100)::DECIMAL(5, 2)
        AS stickiness
FROM dates LEFT JOIN sent ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
