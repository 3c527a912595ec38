-- Each sender's months.
SELECT
    user_address,
    activity_month,
    count(*) AS transaction_count,
    count(DISTINCT block_time::DATE) AS active_days,
    count(DISTINCT to_address) AS unique_contracts_interacted,
    sum(value_eth) AS total_eth_transacted,
    min(block_time) AS first_tx_of_month,
    max(block_time) AS last_tx_of_month,
    count(*) FILTER (NOT is_error) AS successful_tx_count,
    count(*) FILTER (is_error) AS failed_tx_count,
    CASE WHEN count(*) >= 50 THEN 'Power User' WHEN count(*) >= 10 THEN 'Active'
        WHEN count(*) >= 3 THEN 'Casual' ELSE 'Minimal' END AS activity_level
FROM ${sent_transactions}
GROUP BY user_address, activity_month
