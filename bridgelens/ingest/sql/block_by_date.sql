-- The closest blocks on either side of every midnight.
SELECT
    network,
    midnight::DATE AS lookup_date,
    arg_max(block_number, (block_time, block_number)) FILTER (block_time <= midnight)
        AS block_before,
    max(block_time) FILTER (block_time <= midnight) AS time_before,
    arg_min(block_number, (block_time, block_number)) FILTER (block_time >= midnight)
        AS block_after,
    min(block_time) FILTER (block_time >= midnight) AS time_after
FROM (
    SELECT *, unnest(generate_series(
        TIMESTAMPTZ '2024-10-01', TIMESTAMPTZ '2026-02-16', INTERVAL 24 HOUR
    )) AS midnight
    FROM chain_blocks
)
GROUP BY network, midnight
