-- All pairs of wallets with nearly the same contracts. The Spark job may miss a rare one.
WITH usage AS (FROM ${contract_usage} WHERE contracts >= 8)
SELECT
    a.wallet AS wallet_a,
    b.wallet AS wallet_b,
    count(*) AS shared_contracts,
    count(*) / (a.contracts + b.contracts - count(*)) AS jaccard
FROM usage AS a JOIN usage AS b ON a.contract = b.contract AND a.wallet < b.wallet
GROUP BY a.wallet, a.contracts, b.wallet, b.contracts
HAVING 5 * count(*) >= 4 * (a.contracts + b.contracts - count(*))
