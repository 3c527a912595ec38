-- The records of tracked wallets within the window's blocks.
SELECT records.*
FROM ${ingest_tx_pages} AS records
JOIN ${window_blocks} ON network = 'L2'
WHERE wallet IN ${unique_wallets}
    AND regexp_full_match(block_number, '[0-9]+')
    AND try_cast(block_number AS DOUBLE) BETWEEN first_block AND last_block
