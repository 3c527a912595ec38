-- The active months, up to the horizon, of bridgers that were active in their cohort month.
SELECT *
FROM ${relative_activity}
WHERE months_since_bridge <= 12
QUALIFY min(months_since_bridge) OVER (PARTITION BY user_address) = 0
