-- Rows of the retention matrix that break an invariant.
WITH counted AS (
    SELECT check_name, 'error' AS severity, violations
    FROM (
        SELECT
            count(*) FILTER (active_users > cohort_size) AS active_within_cohort,
            count(*) FILTER (retention_rate NOT BETWEEN 0 AND 100) AS rate_in_range,
            count(*) FILTER (months_since_bridge = 0 AND active_users = 0) AS month_zero_active
        FROM ${cohort_retention}
    ) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
)
SELECT * FROM ${check_verdicts}
