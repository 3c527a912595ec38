-- Wallets connected by payments or deposits. Lower addresses spread until none improves.
WITH RECURSIVE wallets AS (
    SELECT from_address AS wallet FROM bridge_deposits UNION SELECT from_address FROM wallet_txs
),
transfers AS (
    SELECT from_address, to_address FROM bridge_deposits
    UNION
    SELECT from_address, to_address FROM ${payments}
),
links AS (
    SELECT unnest([from_address, to_address]) AS one, unnest([to_address, from_address]) AS other
    FROM transfers
    WHERE to_address IN (SELECT wallet FROM wallets)
),
lowest (wallet, cluster_id) USING KEY (wallet) AS (
    SELECT wallet, wallet FROM wallets
    UNION ALL
    SELECT other, min(changed.cluster_id)
    FROM lowest AS changed
    JOIN links ON one = changed.wallet
    JOIN recurring.lowest AS known ON known.wallet = other
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY other
)
SELECT wallet AS user_address, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM lowest
