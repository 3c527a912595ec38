-- Each paid non-depositor's trail of first funders, followed until it ends or repeats.
WITH RECURSIVE funded AS (
    SELECT to_address AS address, arg_min(from_address, (block_time, tx_hash)) AS funder
    FROM ${payments}
    WHERE to_address NOT IN (SELECT from_address FROM bridge_deposits)
    GROUP BY to_address
),
trails AS (
    SELECT address, funder AS reached, [funder] AS trail FROM funded
    UNION ALL
    SELECT trails.address, funder, trail || [funder]
    FROM trails JOIN funded ON funded.address = reached
    WHERE NOT list_contains(trail, funder)
)
SELECT
    address, funder, reached AS root_address, len(trail)::INT AS hops,
    CASE WHEN reached IS NULL THEN 'loop'
        WHEN reached IN (SELECT from_address FROM bridge_deposits) THEN 'depositor'
        ELSE 'unfunded' END AS root_kind
FROM funded
LEFT JOIN (FROM trails WHERE reached NOT IN (SELECT address FROM funded)) USING (address)
