-- The violations of every check on the decoded logs.
SELECT check_name, if(check_name = 'block_range', 'warning', 'error') AS severity, violations
FROM (
    SELECT
        (SELECT count(*) FROM raw_logs) - count(*) AS row_count,
        count(*) - count(DISTINCT (tx_hash, log_index)) AS duplicate_key,
        count(*) - count(tx_hash) AS null_tx_hash,
        count(*) - count(block_number) AS null_block_number,
        count(*) - count(from_address) AS null_from_address,
        count(*) - count(value_eth) AS null_value_eth,
        count(*) FILTER (value_eth < 0) AS negative_value,
        count(*) FILTER (block_number NOT BETWEEN 17000000 AND 30000000) AS block_range
    FROM ${decode_bridge_logs}
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
