-- Bridgers active in their cohort month and at each offset.
SELECT cohort_month, user_segment, months_since_bridge, count(*) AS active_users
FROM ${followed_activity}
GROUP BY ALL
