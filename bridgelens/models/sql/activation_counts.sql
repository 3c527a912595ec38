-- Bridgers active in their cohort month, other than the bridge itself.
SELECT cohort_month, user_segment, count(*) AS activated_users
FROM ${activity_spans}
WHERE lower(user_address) <> '0x28bac82937dc90dbc254d3f48b32013b7cab7e4c'
GROUP BY ALL
