-- Bridgers active in every month up to each offset.
SELECT
    cohort_month, user_segment, months_since_bridge,
    count(*) AS cohort_size,
    count(*) FILTER (unbroken) AS streak_users,
    ((20000 * streak_users + cohort_size) // (2 * cohort_size) / 100)::DECIMAL(5, 2) AS streak_rate
FROM (
    SELECT *,
        bool_and(active) OVER (PARTITION BY user_address ORDER BY months_since_bridge) AS unbroken
    FROM ${bridger_offsets}
)
GROUP BY cohort_month, user_segment, months_since_bridge
