-- Every transaction with its sender and month.
SELECT *,
    from_address AS user_address,
    date_trunc('month', block_time)::DATE AS month_start,
    strftime(block_time, '%Y-%m') AS activity_month
FROM wallet_txs
