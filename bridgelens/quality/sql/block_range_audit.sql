-- Each month's block range, and the processed rows whose block or time lies outside of it.
WITH periods AS (
    SELECT network,
        greatest(month::DATE, DATE '2025-01-27') AS period_start,
        least((month + INTERVAL 1 MONTH)::DATE, DATE '2026-01-27') AS period_end
    FROM generate_series(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS months (month),
        (VALUES ('L1'), ('L2')) AS networks (network)
),
ranges AS (
    SELECT periods.*,
        max(block_number) FILTER (block_time <= period_start) AS from_block,
        max(block_number) FILTER (block_time <= period_end) AS to_block
    FROM periods LEFT JOIN chain_blocks USING (network)
    GROUP BY ALL
),
compared AS (
    SELECT ranges.*, block_number,
        coalesce(block_time >= period_start AND block_time < period_end, false) AS in_period,
        block_number BETWEEN coalesce(from_block, block_number) AND coalesce(to_block, block_number)
            AS in_range
    FROM ranges LEFT JOIN (
        SELECT 'L1' AS network, block_number, block_time FROM ${decode_bridge_logs}
        UNION ALL SELECT 'L2', block_number, block_time FROM ${normalize_transactions}
    ) USING (network)
)
SELECT network, period_start, from_block, to_block,
    count(*) FILTER (in_period) AS row_count,
    min(block_number) FILTER (in_period) AS min_block,
    max(block_number) FILTER (in_period) AS max_block,
    count(*) FILTER (in_period AND NOT in_range) AS outside_range,
    count(*) FILTER (in_range AND NOT in_period) AS outside_period
FROM compared
GROUP BY ALL
