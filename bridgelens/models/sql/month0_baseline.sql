-- Bridgers active in their cohort month.
SELECT cohort_month, user_segment, count(*) AS month0_active_users
FROM ${activity_spans}
GROUP BY ALL
