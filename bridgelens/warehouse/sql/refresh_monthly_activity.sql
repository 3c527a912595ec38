-- The monthly summary over the whole table, with the last batch that touched each row.
SELECT
    user_address,
    activity_month,
    count(*) AS transaction_count,
    count(DISTINCT block_time::DATE) AS active_days,
    count(DISTINCT to_address) AS unique_contracts_interacted,
    sum(value_eth) AS total_eth_transacted,
    if(max(loaded_at) < '2025-12-01', 'initial', strftime(max(loaded_at), '%Y-%m')) AS last_batch
FROM ${sent_transactions}
GROUP BY user_address, activity_month
