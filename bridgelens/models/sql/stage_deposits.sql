-- The deposits inside the window, renamed.
SELECT
    tx_hash AS transaction_hash, block_number, log_index, message_hash AS unique_message_hash,
    block_time AS block_timestamp, unix_time AS block_timestamp_unix, from_address, to_address,
    value_eth, fee_eth, gas_price, gas_used, nonce, loaded_at
FROM ${window_deposits}
