-- The churn flag on the first of every month.
WITH standings AS (
    SELECT as_of, user_address, if(sum(value_eth) > 10, 'Whale', 'Retail') AS user_segment
    FROM generate_series(DATE '2025-02-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS dates (as_of)
    JOIN ${window_deposits} ON block_time < as_of
    GROUP BY as_of, user_address
),
wallets AS (
    SELECT as_of, user_segment, max(block_time) AS last_active
    FROM standings LEFT JOIN wallet_txs ON from_address = user_address AND block_time < as_of
    GROUP BY as_of, user_address, user_segment
)
SELECT
    as_of::DATE AS as_of,
    user_segment,
    count(*) AS bridgers,
    count(*) - count(last_active) AS never_active,
    never_active + count(*) FILTER (last_active < as_of - INTERVAL 2 MONTH) AS churned,
    ((20000 * churned + bridgers) // (2 * bridgers) / 100)::DECIMAL(5, 2) AS churn_rate
FROM wallets
GROUP BY as_of, user_segment
