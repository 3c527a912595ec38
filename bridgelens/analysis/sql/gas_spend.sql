-- Fees per month and bucket.
SELECT
    activity_month,
    activity_bucket,
    count(*) AS tx_count,
    count(fee) AS priced_tx_count,
    count(*) FILTER (is_error) AS failed_tx_count,
    coalesce(sum(fee), 0) AS total_fee_eth,
    coalesce(sum(fee) FILTER (is_error), 0) AS failed_fee_eth,
    ((20000 * failed_tx_count + count(is_error)) // nullif(2 * count(is_error), 0) / 100)
        ::DECIMAL(5, 2) AS failure_rate
FROM (SELECT *, gas_price_gwei * gas_used_int * 0.000000001 AS fee FROM ${bucketed_transactions})
GROUP BY activity_month, activity_bucket
