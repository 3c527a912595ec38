-- The retention matrix. Percentages are rounded half up in integers.
WITH counts AS (
    SELECT *, list_transform(
        if(
            months_since_bridge = 0,
            repeat([coalesce(activated_users, 0)], 3),
            [NULL, active_users, cumulative_users]
        ),
        lambda users: ((20000 * users + cohort_size) // (2 * cohort_size) / 100)::DECIMAL(5, 2)
    ) AS rates
    FROM ${returning_users}
    NATURAL JOIN ${cumulative_retention}
    NATURAL JOIN ${cohort_sizes}
    NATURAL JOIN ${month0_baseline}
    NATURAL LEFT JOIN ${activation_counts}
)
SELECT
    cohort_month, user_segment, months_since_bridge,
    cohort_size, month0_active_users, active_users, cumulative_users,
    if(months_since_bridge = 0, 'activation_rate', 'retention_rate') AS metric_type,
    rates[1] AS activation_rate,
    rates[2] AS retention_rate,
    rates[3] AS cumulative_retention_rate,
    'Month ' || months_since_bridge || if(months_since_bridge = 0, ' (Bridge Month)', '')
        AS month_label
FROM counts
