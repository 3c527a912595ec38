-- The extent of the deposit table.
SELECT
    count(*) AS total_rows, coalesce(sum(value_eth), 0) AS total_eth,
    min(block_time) AS data_start, max(block_time) AS data_end
FROM bridge_deposits
