-- Every sender in every month of the table, with its level then and in the month before.
WITH grid AS (
    SELECT user_address, strftime(unnest(generate_series(
        min(min(month_start)) OVER (), max(max(month_start)) OVER (), INTERVAL 1 MONTH
    )), '%Y-%m') AS activity_month
    FROM ${sent_transactions}
    GROUP BY user_address
)
SELECT
    user_address, activity_month, first_active_month,
    coalesce(activity_level, 'Inactive') AS to_level,
    lag(to_level) OVER (PARTITION BY user_address ORDER BY activity_month) AS from_level
FROM grid
JOIN ${lifetime_activity} USING (user_address)
LEFT JOIN ${monthly_activity} USING (user_address, activity_month)
