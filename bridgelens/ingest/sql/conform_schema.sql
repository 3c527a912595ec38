-- Deposits and transactions in one layout.
SELECT
    'L1' AS network, log_index, block_time, block_number, tx_hash, from_address, to_address,
    value_eth, (gas_price::DECIMAL(20, 0) * 0.000000001)::DECIMAL(20, 9) AS gas_price_gwei,
    gas_used AS gas_used_int, NULL::INT AS nonce_int,
    NULL::BOOLEAN AS is_error, NULL::BOOLEAN AS tx_status,
    NULL::VARCHAR AS method_id, NULL::VARCHAR AS function_name, loaded_at
FROM bridge_deposits
UNION ALL BY NAME
SELECT 'L2' AS network, * FROM wallet_txs
