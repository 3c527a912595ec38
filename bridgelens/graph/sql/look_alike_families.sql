-- The wallets that look-alike pairs connect. The Spark job may miss a rare pair.
WITH RECURSIVE links AS (
    SELECT unnest([wallet_a, wallet_b]) AS one, unnest([wallet_b, wallet_a]) AS other
    FROM ${similar_wallet_pairs}
),
reached AS (
    SELECT one AS wallet, one AS relative FROM links
    UNION
    SELECT wallet, other FROM reached JOIN links ON one = relative
)
SELECT wallet AS user_address, min(relative) AS family_id, count(*) AS family_size,
    contracts AS contract_count
FROM reached JOIN (SELECT DISTINCT wallet, contracts FROM ${contract_usage}) USING (wallet)
GROUP BY wallet, contracts
