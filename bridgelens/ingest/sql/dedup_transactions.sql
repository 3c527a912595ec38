-- The first raw row of every hash.
SELECT
    row_no, nullif(tx_hash, '') AS tx_hash, from_address, to_address, method_id, function_name,
    time_stamp, block_number, value_wei, gas_price, gas_used, nonce, is_error, receipt_status,
    count(*) OVER same_hash AS copies
FROM raw_txs
WINDOW same_hash AS (PARTITION BY nullif(tx_hash, ''))
QUALIFY row_no = min(row_no) OVER same_hash
