-- Traffic in 24-hour windows that start every six hours.
SELECT
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    count(*) AS tx_count,
    count(*) FILTER (is_error) AS failed_tx_count,
    count(*) FILTER (method_id = '0x') AS transfer_count,
    coalesce(sum(value_eth), 0) AS total_eth,
    max(gas_price_gwei) AS max_gas_price_gwei
FROM (
    SELECT *, to_timestamp((floor(epoch(block_time) / 21600) - unnest(range(4))) * 21600)
        AS window_start
    FROM wallet_txs
)
GROUP BY window_start
