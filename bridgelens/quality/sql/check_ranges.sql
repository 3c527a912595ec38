-- Values outside their ranges, with each extract's lowest and highest block.
SELECT * EXCLUDE (family)
FROM ${check_families} JOIN (
    SELECT 'deposits' AS table_name, min(block_number) AS min_block, max(block_number) AS max_block
    FROM ${decode_bridge_logs}
    UNION ALL
    SELECT 'transactions', min(block_number), max(block_number) FROM ${normalize_transactions}
) USING (table_name)
WHERE family = 'ranges'
