-- The Kaplan-Meier curve of each segment.
WITH wallets AS (
    SELECT
        user_segment,
        greatest(first_bridge_timestamp, max(block_time)) AS last_sign,
        (last_sign::DATE - first_bridge_timestamp::DATE)::INT AS lifetime_days
    FROM ${bridgers}
    LEFT JOIN wallet_txs ON from_address = user_address AND block_time <= '2026-01-27'
    GROUP BY user_address, user_segment, first_bridge_timestamp
)
SELECT *,
    product(1 - churned / at_risk) OVER (PARTITION BY user_segment ORDER BY lifetime_days)
        AS survival
FROM (
    SELECT
        user_segment,
        lifetime_days,
        (sum(count(*)) OVER (PARTITION BY user_segment ORDER BY lifetime_days DESC))::BIGINT
            AS at_risk,
        count(*) FILTER (last_sign < '2025-11-01') AS churned,
        count(*) FILTER (last_sign >= '2025-11-01') AS censored
    FROM wallets
    GROUP BY user_segment, lifetime_days
)
