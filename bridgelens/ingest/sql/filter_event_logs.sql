-- The bridge's events within the window's blocks.
SELECT logs.*
FROM ${bridge_event_logs} AS logs
JOIN ${window_blocks} ON network = 'L1'
WHERE regexp_full_match(lower(block_number), '0x[0-9a-f]*')
    AND coalesce(try_cast('0x0' || block_number[3:] AS UBIGINT)::DOUBLE, 'inf')
        BETWEEN first_block AND last_block
