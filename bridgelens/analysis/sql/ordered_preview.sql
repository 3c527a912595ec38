-- The earliest transactions in chain order.
SELECT stored.*, loaded_at
FROM ${stored_transactions} AS stored
JOIN (SELECT tx_hash, loaded_at FROM wallet_txs) USING (tx_hash)
ORDER BY block_number, nonce_int NULLS LAST, tx_hash
LIMIT 20
