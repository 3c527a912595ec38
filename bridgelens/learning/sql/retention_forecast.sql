-- A weighted fit, made by repeating each point once for every wallet of its cohort.
WITH points AS (
    SELECT
        user_segment, cohort_month, ln(months_since_bridge) AS x,
        ln(active_users / cohort_size) AS y, unnest(range(cohort_size)) AS wallet_no
    FROM ${cohort_retention}
    WHERE months_since_bridge
        BETWEEN 1 AND date_diff('month', (cohort_month || '-01')::DATE, DATE '2026-01-01')
)
SELECT *, 100 * exp(intercept + slope * ln(months_since_bridge)) AS predicted_rate
FROM (
    SELECT
        user_segment,
        unnest(range(1, 25))::INT AS months_since_bridge,
        count(*) FILTER (wallet_no = 0) AS point_count,
        regr_intercept(y, x) AS intercept,
        regr_slope(y, x) AS slope
    FROM points
    GROUP BY user_segment
    HAVING count(DISTINCT x) >= 2
)
