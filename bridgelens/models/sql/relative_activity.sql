-- Each bridger's active months from its cohort month on.
SELECT DISTINCT
    user_address, cohort_month, user_segment, activity_month,
    date_diff('month', first_bridge_date, month_start)::INT AS months_since_bridge
FROM ${bridgers}
JOIN ${sent_transactions} USING (user_address)
WHERE activity_month >= cohort_month
