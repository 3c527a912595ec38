-- Each bridger's first deposit and totals.
SELECT
    user_address,
    min(block_time) AS first_bridge_timestamp,
    min(block_time)::DATE AS first_bridge_date,
    strftime(min(block_time), '%Y-%m') AS cohort_month,
    count(*) AS total_bridge_count,
    sum(value_eth) AS total_bridged_eth
FROM ${window_deposits}
GROUP BY user_address
