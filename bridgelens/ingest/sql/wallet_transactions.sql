-- What each tracked wallet sent or received within the window's blocks.
WITH parties AS (
    SELECT from_address AS wallet, * FROM wallet_txs
    UNION
    SELECT to_address AS wallet, * FROM wallet_txs
)
SELECT
    wallet,
    tx_hash,
    CASE WHEN from_address = to_address THEN 'self' WHEN wallet = from_address THEN 'out'
        ELSE 'in' END AS direction,
    block_number, block_time, from_address, to_address, value_eth
FROM parties
WHERE wallet IN ${unique_wallets} AND block_number BETWEEN 14097600 AND 29865600
