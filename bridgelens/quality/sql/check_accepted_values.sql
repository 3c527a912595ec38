-- Unknown labels in the user dimension.
WITH counted AS (
    SELECT check_name, 'error' AS severity, violations
    FROM (
        SELECT
            count(DISTINCT user_segment) FILTER (user_segment NOT IN ('Whale', 'Retail'))
                AS user_segment,
            count(DISTINCT user_tier) FILTER (user_tier NOT IN (
                'Mega Whale (>100 ETH)', 'Whale (10-100 ETH)', 'Mid-tier (1-10 ETH)',
                'Retail (0.1-1 ETH)', 'Micro (<0.1 ETH)'
            )) AS user_tier,
            count(DISTINCT engagement_status) FILTER (engagement_status NOT IN (
                'High Value Retained (3+ months, Whale)', 'Retained (3+ months)',
                'Engaged (1-2 months)', 'Bridge Only (0 months)'
            )) AS engagement_status
        FROM ${user_dimension}
    ) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
)
SELECT * FROM ${check_verdicts}
