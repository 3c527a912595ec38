-- Cohort sizes and active users per offset.
SELECT cohort_month, user_segment, months_since_bridge, cohort_size, active_users
FROM ${returning_users} NATURAL JOIN ${cohort_sizes}
