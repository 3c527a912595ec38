-- Who called which contract, with the contracts of the wallet and the users of the contract.
SELECT
    from_address AS wallet,
    to_address AS contract,
    count(*) OVER (PARTITION BY from_address) AS contracts,
    count(*) OVER (PARTITION BY to_address) AS users
FROM wallet_txs
WHERE to_address IS NOT NULL AND method_id <> '0x'
GROUP BY from_address, to_address
