-- Deposits per chunk of 100,000 blocks.
SELECT
    (row_number() OVER (ORDER BY from_block))::INT AS chunk_no,
    from_block,
    to_block,
    count(block_number) AS log_count,
    (sum(count(block_number)) OVER (ORDER BY from_block))::BIGINT AS running_total,
    count(block_number) >= 10000 AS at_cap
FROM (
    SELECT from_block, least(from_block + 99999, 23877600) AS to_block
    FROM generate_series(21249600, 23877600, 100000) AS starts (from_block)
)
LEFT JOIN bridge_deposits ON block_number BETWEEN from_block AND to_block
GROUP BY from_block, to_block
