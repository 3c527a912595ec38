-- The master table of bridgers.
WITH totals AS (
    SELECT
        user_address, cohort_month, first_bridge_date, user_segment, user_tier,
        volume_rank_in_cohort, total_bridged_eth, total_bridge_count,
        count(DISTINCT activity_month) AS active_months,
        count(tx_hash) AS lifetime_tx_count,
        coalesce(sum(value_eth), 0) AS lifetime_eth_transacted,
        min(activity_month) AS first_active_month,
        max(activity_month) AS last_active_month
    FROM ${segment_users}
    LEFT JOIN ${sent_transactions} USING (user_address)
    GROUP BY ALL
)
SELECT *,
    coalesce(last_active_month < '2025-11', true) AS is_churned,
    CASE
        WHEN active_months >= 3 AND user_segment = 'Whale'
            THEN 'High Value Retained (3+ months, Whale)'
        WHEN active_months >= 3 THEN 'Retained (3+ months)'
        WHEN active_months >= 1 THEN 'Engaged (1-2 months)'
        ELSE 'Bridge Only (0 months)' END AS engagement_status
FROM totals
