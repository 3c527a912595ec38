-- Bridgers that left within a week and never came back.
WITH weeks AS (
    SELECT
        user_address, first_bridge_timestamp AS opens, opens + INTERVAL 7 DAY AS closes,
        sum(value_eth) AS deposited_eth
    FROM ${user_cohorts} JOIN ${window_deposits} USING (user_address)
    WHERE block_time < first_bridge_timestamp + INTERVAL 7 DAY
    GROUP BY user_address, first_bridge_timestamp
)
SELECT
    user_address,
    deposited_eth,
    count(*) FILTER (is_exit) AS exit_count,
    coalesce(sum(value_eth) FILTER (is_exit), 0) AS exited_eth,
    min(block_time) FILTER (is_exit) AS first_exit_time,
    count(*) FILTER (block_time >= closes) AS later_tx_count,
    exit_count > 0 AND later_tx_count = 0 AS passed_through
FROM (
    SELECT *, activity_bucket = 'Bridging' AND NOT is_error
        AND block_time >= opens AND block_time < closes AS is_exit
    FROM weeks LEFT JOIN ${bucketed_transactions} USING (user_address)
)
GROUP BY user_address, deposited_eth
