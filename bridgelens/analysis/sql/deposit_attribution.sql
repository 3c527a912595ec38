-- The transactions credited to each deposit.
WITH credited AS (
    SELECT d.tx_hash, d.log_index, t.value_eth AS sent_eth, t.block_time AS sent_at
    FROM wallet_txs AS t
    JOIN bridge_deposits AS d ON d.from_address = t.from_address AND d.block_time <= t.block_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY t.tx_hash ORDER BY d.block_time DESC, d.log_index DESC, d.tx_hash DESC
    )
)
SELECT
    tx_hash, log_index, from_address AS user_address,
    count(sent_at) AS tx_count, coalesce(sum(sent_eth), 0) AS transacted_eth,
    min(sent_at) AS first_tx_time, max(sent_at) AS last_tx_time
FROM bridge_deposits LEFT JOIN credited USING (tx_hash, log_index)
GROUP BY ALL
