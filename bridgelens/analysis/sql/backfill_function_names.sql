-- The likeliest signature of every unnamed call.
WITH best AS (
    SELECT
        method_id, function_name AS resolved_name, count(*) AS support,
        count(*) OVER (PARTITION BY method_id) AS candidates
    FROM wallet_txs
    WHERE function_name IS NOT NULL
    GROUP BY method_id, function_name
    QUALIFY row_number() OVER (PARTITION BY method_id ORDER BY count(*) DESC, function_name) = 1
)
SELECT
    tx_hash, method_id, resolved_name,
    coalesce(support, 0) AS support, coalesce(candidates, 0) AS candidate_count
FROM wallet_txs LEFT JOIN best USING (method_id)
WHERE function_name IS NULL AND method_id <> '0x'
