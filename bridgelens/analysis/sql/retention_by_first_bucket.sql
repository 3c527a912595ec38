-- Retention by the bucket of the first transaction after bridging.
WITH firsts AS (
    SELECT user_address, arg_min(activity_bucket, (block_time, tx_hash)) AS bucket
    FROM ${user_cohorts} JOIN ${bucketed_transactions} USING (user_address)
    WHERE block_time >= first_bridge_timestamp
    GROUP BY user_address
)
SELECT
    coalesce(bucket, 'None') AS first_bucket,
    months_since_bridge,
    count(*) AS observed_users,
    count(*) FILTER (active) AS active_users,
    ((20000 * active_users + count(*)) // (2 * count(*)) / 100)::DECIMAL(5, 2) AS retention_rate
FROM ${bridger_offsets} LEFT JOIN firsts USING (user_address)
WHERE observed AND months_since_bridge >= 1
GROUP BY bucket, months_since_bridge
