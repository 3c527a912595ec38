-- The rows of every input table.
SELECT 'log_pages' AS table_name, true AS table_exists, count(*) AS row_count FROM log_pages
UNION ALL SELECT 'tx_pages', true, count(*) FROM tx_pages
UNION ALL SELECT 'raw_logs', true, count(*) FROM raw_logs
UNION ALL SELECT 'raw_txs', true, count(*) FROM raw_txs
UNION ALL SELECT 'tx_exports', true, count(*) FROM tx_exports
UNION ALL SELECT 'bridge_deposits', true, count(*) FROM bridge_deposits
UNION ALL SELECT 'wallet_txs', true, count(*) FROM wallet_txs
UNION ALL SELECT 'chain_blocks', true, count(*) FROM chain_blocks
UNION ALL SELECT 'milestone_lines', true, count(*) FROM milestone_lines
UNION ALL SELECT 'bucket_rules', true, count(*) FROM bucket_rules
