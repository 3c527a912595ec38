-- Each sender's visits.
WITH paced AS (
    SELECT *, block_time >= lag(block_time) OVER timeline + INTERVAL 30 MINUTE AS opens
    FROM wallet_txs
    WINDOW timeline AS (PARTITION BY from_address ORDER BY block_time)
)
SELECT
    from_address AS user_address,
    min(block_time) AS visit_start,
    max(block_time) AS visit_end,
    count(*) AS tx_count,
    count(*) FILTER (is_error) AS failed_tx_count,
    count(DISTINCT to_address) AS recipients,
    coalesce(sum(value_eth), 0) AS total_eth
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY from_address ORDER BY block_time) AS visit
    FROM paced
)
GROUP BY from_address, visit
