-- Successful transfers of ETH to another address.
SELECT *
FROM wallet_txs
WHERE method_id = '0x' AND value_eth > 0 AND NOT is_error AND to_address <> from_address
