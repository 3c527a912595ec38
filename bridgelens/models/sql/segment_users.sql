-- Bridgers ranked by volume within their cohort.
SELECT
    user_address, cohort_month, first_bridge_date, total_bridged_eth, total_bridge_count,
    user_segment, user_tier, rank() OVER by_volume AS volume_rank_in_cohort
FROM ${bridgers}
WINDOW by_volume AS (PARTITION BY cohort_month ORDER BY total_bridged_eth DESC, user_address)
