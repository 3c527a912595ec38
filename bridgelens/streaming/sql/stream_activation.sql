-- The first transaction of each deposit's recipient within a day.
SELECT
    d.tx_hash, d.log_index, d.to_address AS recipient, d.block_time AS deposit_time,
    arg_min(t.tx_hash, (t.block_time, t.tx_hash)) AS first_tx_hash,
    min(t.block_time) AS first_tx_time
FROM bridge_deposits AS d
JOIN wallet_txs AS t ON t.from_address = d.to_address
    AND t.block_time BETWEEN d.block_time AND d.block_time + INTERVAL 24 HOUR
GROUP BY ALL
