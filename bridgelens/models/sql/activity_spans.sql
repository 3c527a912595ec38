-- How long each bridger that was active in its cohort month stayed so.
SELECT
    user_address, cohort_month, user_segment,
    max(months_since_bridge) AS last_offset, count(*)::INT AS active_month_count
FROM ${followed_activity}
GROUP BY ALL
