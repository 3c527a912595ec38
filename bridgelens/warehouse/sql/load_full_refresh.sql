-- Control totals of the freshly loaded tables.
SELECT
    table_name, strftime(block_time, '%Y-%m') AS block_month,
    count(*) AS row_count, count(DISTINCT from_address) AS senders, sum(value_eth) AS total_eth,
    min(block_time) AS first_time, max(block_time) AS last_time
FROM (
    SELECT 'deposits' AS table_name, * FROM ${loaded_deposits}
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, * FROM ${loaded_transactions}
)
GROUP BY ALL
