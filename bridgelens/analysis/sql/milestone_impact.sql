-- Growth and traffic in the months around each milestone.
WITH events AS (
    SELECT first_bridge_date AS day, user_address AS bridger, NULL AS sender FROM ${user_cohorts}
    UNION ALL
    SELECT block_time::DATE, NULL, from_address FROM wallet_txs
)
SELECT
    line_no, event_month, feature,
    count(bridger) FILTER (shift = -1) AS new_bridgers_before,
    count(bridger) FILTER (shift = 0) AS new_bridgers_during,
    count(bridger) FILTER (shift = 1) AS new_bridgers_after,
    count(DISTINCT sender) FILTER (shift = -1) AS active_wallets_before,
    count(DISTINCT sender) FILTER (shift = 0) AS active_wallets_during,
    count(DISTINCT sender) FILTER (shift = 1) AS active_wallets_after,
    count(sender) FILTER (shift = -1) AS tx_count_before,
    count(sender) FILTER (shift = 0) AS tx_count_during,
    count(sender) FILTER (shift = 1) AS tx_count_after
FROM (SELECT *, unnest([-1, 0, 1]) AS shift FROM ${seed_milestones})
LEFT JOIN events
    ON date_trunc('month', day) = try_cast(event_month || '-01' AS DATE) + to_months(shift)
GROUP BY ALL
