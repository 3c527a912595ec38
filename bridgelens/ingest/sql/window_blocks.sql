-- The analysis window as block numbers on each chain; an open end is infinite.
SELECT
    network,
    coalesce(max(block_number::DOUBLE) FILTER (block_time <= '2025-01-27'), '-inf') AS first_block,
    coalesce(max(block_number::DOUBLE) FILTER (block_time <= '2026-01-27'), 'inf') AS last_block
FROM (VALUES ('L1'), ('L2')) AS networks (network)
LEFT JOIN chain_blocks USING (network)
GROUP BY network
