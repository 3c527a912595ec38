-- Each sender's lifetime summary with its latest transaction.
SELECT *
FROM ${lifetime_activity}
NATURAL JOIN (
    SELECT from_address AS user_address, arg_max(tx_hash, (block_time, tx_hash)) AS last_tx_hash
    FROM wallet_txs
    GROUP BY from_address
)
