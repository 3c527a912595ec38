-- New, retained, resurrected and lapsed wallets per month.
SELECT
    activity_month,
    count(*) FILTER (to_level <> 'Inactive') AS active_users,
    count(*) FILTER (activity_month = first_active_month) AS new_users,
    count(*) FILTER (to_level <> 'Inactive' AND from_level <> 'Inactive') AS retained_users,
    active_users - new_users - retained_users AS resurrected_users,
    count(*) FILTER (to_level = 'Inactive' AND from_level <> 'Inactive') AS lapsed_users
FROM ${wallet_calendar}
GROUP BY activity_month
