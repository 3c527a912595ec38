-- Bridgers that transacted, came back and bridged again.
WITH first_step AS (
    SELECT *, (
        SELECT min(block_time) FROM wallet_txs
        WHERE from_address = user_address AND block_time
            BETWEEN first_bridge_timestamp AND first_bridge_timestamp + INTERVAL 7 DAY
    ) AS activated_at
    FROM ${bridgers}
),
second_step AS (
    SELECT *, (
        SELECT min(block_time) FROM wallet_txs
        WHERE from_address = user_address AND block_time::DATE > activated_at::DATE
            AND block_time <= first_bridge_timestamp + INTERVAL 30 DAY
    ) AS returned_at
    FROM first_step
),
third_step AS (
    SELECT *, (
        SELECT min(block_time) FROM ${window_deposits}
        WHERE from_address = second_step.user_address AND block_time > returned_at
    ) AS rebridged_at
    FROM second_step
)
SELECT
    cohort_month, user_segment, count(*) AS bridged, count(activated_at) AS activated,
    count(returned_at) AS returned, count(rebridged_at) AS rebridged
FROM third_step
GROUP BY ALL
