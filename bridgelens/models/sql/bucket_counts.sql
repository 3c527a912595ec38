-- Transactions and wallets per month, bucket, segment and tier.
SELECT
    activity_month, activity_bucket, user_segment, user_tier,
    count(*) AS transaction_count, count(DISTINCT user_address) AS unique_users
FROM ${enrich_activity}
GROUP BY ALL
