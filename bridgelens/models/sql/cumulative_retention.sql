-- Bridgers with more than N active months, the cohort month among them.
SELECT
    cohort_month, user_segment, months_since_bridge,
    count(*) FILTER (active_month_count > months_since_bridge) AS cumulative_users
FROM (SELECT *, unnest(range(13))::INT AS months_since_bridge FROM ${activity_spans})
GROUP BY ALL
