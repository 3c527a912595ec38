-- Moves between buckets under the proposed rules.
WITH proposed AS (
    SELECT function_name, arg_min(activity_bucket, rule_no) AS bucket
    FROM (SELECT DISTINCT function_name FROM wallet_txs)
    JOIN bucket_rules ON lower(function_name) LIKE lower(like_pattern)
    GROUP BY function_name
)
SELECT *, current_bucket <> proposed_bucket AS changed
FROM (
    SELECT
        activity_bucket AS current_bucket,
        coalesce(bucket, if(function_name IS NULL, 'Unknown', 'Unclassified')) AS proposed_bucket,
        count(*) AS tx_count,
        count(DISTINCT from_address) AS wallets,
        count(DISTINCT function_name) AS signatures
    FROM ${bucketed_transactions} LEFT JOIN proposed USING (function_name)
    GROUP BY ALL
)
