-- The daily series of the window.
WITH deposits AS (FROM ${window_deposits} JOIN ${user_cohorts} USING (user_address))
SELECT *,
    sum(bridged_eth) OVER (ORDER BY bridge_date ROWS 6 PRECEDING) AS trailing_7d_eth,
    sum(bridged_eth) OVER (ORDER BY bridge_date) AS cumulative_eth
FROM (
    SELECT
        day::DATE AS bridge_date,
        count(user_address) AS deposit_count,
        count(DISTINCT user_address) AS wallets,
        count(DISTINCT user_address) FILTER (first_bridge_date = day) AS new_wallets,
        coalesce(sum(value_eth), 0) AS bridged_eth,
        coalesce(sum(fee_eth), 0) AS fee_eth
    FROM generate_series(DATE '2025-01-27', DATE '2026-01-27', INTERVAL 1 DAY) AS dates (day)
    LEFT JOIN deposits ON block_time::DATE = day
    GROUP BY day
)
