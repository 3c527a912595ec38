-- Percentiles of the wait from first deposit to first transaction.
WITH wallets AS (
    SELECT
        user_address, cohort_month, user_segment,
        min(floor(epoch(block_time)) - floor(epoch(first_bridge_timestamp)))
            FILTER (block_time >= first_bridge_timestamp)::BIGINT AS wait,
        bool_or(block_time < first_bridge_timestamp) AS active_before
    FROM ${bridgers} LEFT JOIN ${sent_transactions} USING (user_address)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (waits),
    waits[ceil(0.5 * users_with_wait)::BIGINT] AS p50_seconds,
    waits[ceil(0.9 * users_with_wait)::BIGINT] AS p90_seconds,
    waits[ceil(0.99 * users_with_wait)::BIGINT] AS p99_seconds
FROM (
    SELECT
        cohort_month, user_segment, count(*) AS cohort_size, count(wait) AS users_with_wait,
        count(*) FILTER (active_before) AS users_active_before,
        list(wait ORDER BY wait NULLS LAST) AS waits
    FROM wallets
    GROUP BY ALL
)
