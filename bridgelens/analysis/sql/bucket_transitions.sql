-- Steps between neighbours in each sender's path of buckets.
WITH paths AS (
    SELECT user_address, ['Start']
        || list(activity_bucket ORDER BY block_number, nonce_int NULLS LAST, tx_hash)
        || ['End'] AS path
    FROM ${bucketed_transactions}
    GROUP BY user_address
),
steps AS (
    SELECT user_address, unnest(path[:-2]) AS from_bucket, unnest(path[2:]) AS to_bucket FROM paths
)
SELECT * EXCLUDE (n), ((20000 * step_count + n) // (2 * n) / 100)::DECIMAL(5, 2) AS pct_of_from
FROM (
    SELECT
        from_bucket, to_bucket, count(*) AS step_count, count(DISTINCT user_address) AS wallets,
        sum(count(*)) OVER (PARTITION BY from_bucket) AS n
    FROM steps
    GROUP BY from_bucket, to_bucket
)
