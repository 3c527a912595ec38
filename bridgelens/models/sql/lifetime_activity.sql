-- Each sender's whole history.
SELECT
    user_address,
    count(DISTINCT activity_month) AS active_months,
    count(*) AS lifetime_tx_count,
    coalesce(sum(value_eth), 0) AS lifetime_eth_transacted,
    min(activity_month) AS first_active_month,
    max(activity_month) AS last_active_month
FROM ${sent_transactions}
GROUP BY user_address
