-- The deposit table after merging the raw logs.
WITH highest AS (
    SELECT * EXCLUDE (faults)
    FROM ${deposit_faults}
    WHERE faults = [] OR faults = ['primary_key *']
    QUALIFY block_number = max(block_number) OVER (PARTITION BY tx_hash, log_index)
),
versions AS (
    SELECT *, true AS fetched
    FROM highest
    QUALIFY count(*) OVER (PARTITION BY tx_hash, log_index) = 1
    UNION ALL BY NAME
    SELECT * EXCLUDE (loaded_at), false AS fetched FROM bridge_deposits
)
SELECT * EXCLUDE (fetched), CASE count(*) OVER (PARTITION BY tx_hash, log_index)
    WHEN 1 THEN if(fetched, 'inserted', 'kept')
    ELSE if(fetched, 'moved', 'ignored') END AS merge_action
FROM versions
QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY block_number DESC, fetched) = 1
