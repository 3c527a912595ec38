-- Runs of numbers missing from each counter.
WITH counters AS (
    SELECT 'bridge' AS sequence_kind, '*' AS owner_address, nonce FROM bridge_deposits
    UNION
    SELECT 'wallet', from_address, nonce_int FROM wallet_txs
)
SELECT
    sequence_kind,
    owner_address,
    lag(nonce) OVER (PARTITION BY sequence_kind, owner_address ORDER BY nonce) + 1 AS first_missing,
    nonce - 1 AS last_missing,
    nonce - first_missing AS missing_count
FROM counters
WHERE nonce IS NOT NULL
QUALIFY missing_count > 0
