-- The user dimension over the merged tables, set beside the one from before.
WITH was AS MATERIALIZED ${user_dimension},
merged_deposits AS MATERIALIZED ${merge_deposits},
merged_transactions AS MATERIALIZED ${upsert_transactions},
now AS MATERIALIZED (
    WITH bridge_deposits AS (FROM merged_deposits), wallet_txs AS (FROM merged_transactions)
    FROM ${user_dimension}
),
differing AS (FROM now EXCEPT FROM was),
differing_beyond_rank AS (
    SELECT * EXCLUDE (volume_rank_in_cohort) FROM now
    EXCEPT SELECT * EXCLUDE (volume_rank_in_cohort) FROM was
)
SELECT *, CASE
    WHEN user_address NOT IN (SELECT user_address FROM was) THEN 'added'
    WHEN user_address IN (SELECT user_address FROM differing_beyond_rank) THEN 'changed'
    WHEN user_address IN (SELECT user_address FROM differing) THEN 'reranked'
    ELSE 'unchanged' END AS row_change
FROM now
UNION ALL
SELECT *, 'removed' FROM was ANTI JOIN now USING (user_address)
