-- How late the rows of each month were loaded.
SELECT
    table_name,
    strftime(block_time, '%Y-%m') AS block_month,
    count(*) AS row_count,
    count(*) FILTER (loaded_at::DATE - block_time::DATE > 1) AS late_rows,
    ((20000 * late_rows + row_count) // (2 * row_count) / 100)::DECIMAL(5, 2) AS late_pct,
    max(loaded_at::DATE - block_time::DATE)::INT AS longest_delay_days,
    max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'bridge_deposits' AS table_name, block_time, loaded_at FROM bridge_deposits
    UNION ALL
    SELECT 'wallet_txs', block_time, loaded_at FROM wallet_txs
)
GROUP BY table_name, block_month
