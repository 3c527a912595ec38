-- All transactions, renamed.
SELECT
    tx_hash AS transaction_hash, block_number, nonce_int AS nonce, block_time AS block_timestamp,
    from_address, to_address, value_eth, gas_price_gwei, gas_used_int AS gas_used,
    is_error AS if_transaction_failed, tx_status, method_id, function_name, loaded_at
FROM wallet_txs
