-- The bucket counts with each row's share of its month.
SELECT
    counts.*,
    ((20000 * transaction_count + n) // (2 * n) / 100)::DECIMAL(5, 2) AS pct_of_month_txns
FROM ${bucket_counts} AS counts
NATURAL JOIN (SELECT activity_month, count(*) AS n FROM ${sent_transactions} GROUP BY ALL)
