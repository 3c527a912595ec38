-- Each contract's five closest others, from all pairs.
WITH usage AS ${contract_usage}
SELECT
    a.contract AS contract_address,
    (row_number() OVER (PARTITION BY a.contract ORDER BY count(*) DESC, b.contract))::INT
        AS affinity_rank,
    b.contract AS related_address,
    count(*) AS shared_wallets,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM usage AS a JOIN usage AS b ON a.wallet = b.wallet AND a.contract <> b.contract
GROUP BY a.contract, a.users, b.contract, b.users
HAVING count(*) >= 2
QUALIFY affinity_rank <= 5
