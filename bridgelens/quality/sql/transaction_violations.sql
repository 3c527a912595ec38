-- The violations of every check on the clean transactions.
SELECT
    check_name,
    if(check_name IN ('duplicate_hash', 'block_range'), 'warning', 'error') AS severity,
    violations
FROM (
    SELECT
        (SELECT count(DISTINCT coalesce(tx_hash, '')) FROM raw_txs) - count(*) AS row_count,
        count(*) - count(DISTINCT coalesce(tx_hash, '')) AS duplicate_hash,
        count(*) - count(tx_hash) AS null_tx_hash,
        count(*) - count(block_number) AS null_block_number,
        count(*) - count(from_address) AS null_from_address,
        count(*) - count(value_eth) AS null_value_eth,
        count(*) FILTER (value_eth < 0) AS negative_value,
        count(*) FILTER (gas_price_gwei < 0) AS negative_gas_price,
        count(*) FILTER (block_number NOT BETWEEN 0 AND 100000000) AS block_range
    FROM ${normalize_transactions}
) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
