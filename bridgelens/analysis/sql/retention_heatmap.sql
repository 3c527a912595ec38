-- The retention triangle with pooled rows.
WITH cells AS (
    SELECT
        coalesce(cohort_month, 'All') AS cohort, coalesce(user_segment, 'All') AS segment,
        months_since_bridge, count(*) AS cohort_size,
        nullif(count(*) FILTER (observed), 0) AS seen,
        count(*) FILTER (observed AND active AND started) AS kept
    FROM (
        SELECT *,
            first(active) OVER (PARTITION BY user_address ORDER BY months_since_bridge) AS started
        FROM ${bridger_offsets}
    )
    GROUP BY months_since_bridge, CUBE (cohort_month, user_segment)
)
SELECT
    cohort AS cohort_month, segment AS user_segment, cohort_size,
    r[1] AS month_0, r[2] AS month_1, r[3] AS month_2, r[4] AS month_3, r[5] AS month_4,
    r[6] AS month_5, r[7] AS month_6, r[8] AS month_7, r[9] AS month_8, r[10] AS month_9,
    r[11] AS month_10, r[12] AS month_11, r[13] AS month_12
FROM (
    SELECT cohort, segment, cohort_size, list(
        ((20000 * kept + seen) // (2 * seen) / 100)::DECIMAL(5, 2) ORDER BY months_since_bridge
    ) AS r
    FROM cells
    GROUP BY ALL
)
