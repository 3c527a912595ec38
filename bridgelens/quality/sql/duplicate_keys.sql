-- Raw keys with several rows.
SELECT
    table_name, tx_hash, log_index, copies, copies - 1 AS surplus,
    versions, versions > 1 AS conflicting
FROM (
    SELECT
        'raw_logs' AS table_name, tx_hash, log_index,
        count(*) AS copies, count(DISTINCT raw_logs) AS versions
    FROM raw_logs
    GROUP BY tx_hash, log_index
    UNION ALL
    SELECT 'raw_txs', tx_hash, NULL, count(*), count(DISTINCT content)
    FROM (SELECT * EXCLUDE (row_no, wallet) FROM raw_txs) AS content
    GROUP BY tx_hash
)
WHERE tx_hash <> '' AND copies > 1
