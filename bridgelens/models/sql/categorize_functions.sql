-- The bucket, month and date of every transaction.
SELECT
    tx_hash AS transaction_hash, user_address, block_time AS block_timestamp, activity_month,
    block_time::DATE AS activity_hour, function_name, activity_bucket
FROM ${bucketed_transactions}
