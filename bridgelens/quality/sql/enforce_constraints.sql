-- One row per processed row and broken constraint.
SELECT
    table_name, tx_hash, log_index,
    split_part(fault, ' ', 1) AS rule_name, split_part(fault, ' ', 2) AS column_name
FROM (
    SELECT 'deposits' AS table_name, tx_hash, log_index, unnest(faults) AS fault
    FROM ${deposit_faults}
    UNION ALL
    SELECT 'transactions', tx_hash, NULL, unnest(faults) FROM ${transaction_faults}
)
