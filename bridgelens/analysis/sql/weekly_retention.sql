-- Weekly cohorts in seven-day periods.
WITH wallets AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT *, date_trunc('week', first_bridge_date)::DATE AS cohort_week FROM ${user_cohorts})
),
weeks AS (
    SELECT DISTINCT
        user_address, cohort_week, cohort_size,
        ((epoch_us(block_time) - epoch_us(first_bridge_timestamp)) // 604800000000)::INT AS week_no
    FROM wallets JOIN ${sent_transactions} USING (user_address)
    WHERE block_time >= first_bridge_timestamp
)
SELECT
    cohort_week, week_no, cohort_size, count(*) AS active_users,
    ((20000 * count(*) + cohort_size) // (2 * cohort_size) / 100)::DECIMAL(5, 2) AS retention_rate
FROM weeks
WHERE week_no <= 52
GROUP BY cohort_week, week_no, cohort_size
