-- The largest wallets' shares and the Gini coefficient.
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY cohort ORDER BY x) AS i,
        count(*) OVER (PARTITION BY cohort) AS n
    FROM (
        SELECT unnest([cohort_month, 'All']) AS cohort, total_bridged_eth AS x FROM ${user_cohorts}
    )
)
SELECT
    cohort AS cohort_month,
    count(*) AS wallets,
    sum(x) AS total_eth,
    sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS share_largest_1pct,
    sum(x) FILTER (i > n - ceil(n / 10)) / nullif(sum(x), 0) AS share_largest_10pct,
    sum((2 * i - n - 1) * x::DOUBLE) / count(*) / nullif(sum(x), 0) AS gini
FROM ranked
GROUP BY cohort
