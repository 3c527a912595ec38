-- Every bridger at every offset: whether the offset has been reached, and whether it was active.
SELECT
    user_address, cohort_month, user_segment, months_since_bridge,
    date_diff('month', first_bridge_date, DATE '2026-01-01') >= months_since_bridge AS observed,
    activity_month IS NOT NULL AS active
FROM (SELECT *, unnest(range(13))::INT AS months_since_bridge FROM ${bridgers})
NATURAL LEFT JOIN ${relative_activity}
