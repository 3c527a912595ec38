-- What each raw log's payload says.
SELECT tx_hash, log_index, fee_eth, value_eth, nonce, payload_readable FROM ${log_fields}
