-- The transaction table without its load time.
SELECT
    block_time, block_number, tx_hash, from_address, to_address, value_eth, gas_price_gwei,
    gas_used_int, nonce_int, is_error, tx_status, method_id, function_name
FROM wallet_txs
