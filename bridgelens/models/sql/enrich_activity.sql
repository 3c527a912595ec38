-- Every transaction with its bucket and its sender's classes.
SELECT
    tx_hash AS transaction_hash, user_address, activity_month, activity_bucket,
    coalesce(user_segment, 'Unknown') AS user_segment,
    coalesce(user_tier, 'Unknown') AS user_tier
FROM ${bucketed_transactions}
LEFT JOIN ${bridgers} USING (user_address)
