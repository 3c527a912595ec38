-- Totals of the user dimension for every combination of filters.
SELECT * EXCLUDE (n), ((20000 * wallets + n) // (2 * n) / 100)::DECIMAL(5, 2) AS pct_of_wallets
FROM (
    SELECT
        coalesce(cohort_month, 'All') AS cohort_month,
        coalesce(user_segment, 'All') AS user_segment,
        coalesce(engagement_status, 'All') AS engagement_status,
        count(*) AS wallets,
        count(*) FILTER (is_churned) AS churned_wallets,
        sum(total_bridged_eth) AS bridged_eth,
        sum(lifetime_tx_count)::BIGINT AS tx_count,
        avg(active_months) AS avg_active_months,
        (SELECT count(*) FROM ${user_cohorts}) AS n
    FROM ${user_dimension}
    GROUP BY CUBE (cohort_month, user_segment, engagement_status)
    HAVING count(*) > 0
)
