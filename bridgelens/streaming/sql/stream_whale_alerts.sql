-- The deposit with which each wallet first passed each threshold.
WITH running AS (
    SELECT *, sum(value_eth) OVER arrival AS running_eth, count(*) OVER arrival AS deposit_count
    FROM ${window_deposits}
    WINDOW arrival AS (PARTITION BY user_address ORDER BY loaded_at, block_time, tx_hash, log_index)
)
SELECT user_address, threshold_eth, tx_hash, log_index, block_time, running_eth, deposit_count
FROM running JOIN (VALUES (10), (100)) AS thresholds (threshold_eth) ON running_eth > threshold_eth
QUALIFY deposit_count = min(deposit_count) OVER (PARTITION BY user_address, threshold_eth)
