-- Every sender's transactions in chain order.
SELECT
    tx_hash,
    from_address AS user_address,
    row_number() OVER history AS seq_no,
    block_time,
    (floor(epoch(block_time)) - floor(epoch(lag(block_time) OVER history)))::BIGINT
        AS seconds_since_previous,
    sum(coalesce(value_eth, 0)) OVER history AS running_eth
FROM wallet_txs
WINDOW history AS (PARTITION BY from_address ORDER BY block_number, nonce_int NULLS LAST, tx_hash)
