-- Each address's daily credits and charges, with its running balance.
WITH flows AS (
    SELECT to_address AS address, block_time, 'bridged' AS kind, value_eth AS amount
    FROM bridge_deposits
    UNION ALL SELECT to_address, block_time, 'received', value_eth FROM wallet_txs WHERE NOT is_error
    UNION ALL SELECT from_address, block_time, 'sent', -value_eth FROM wallet_txs WHERE NOT is_error
    UNION ALL
    SELECT from_address, block_time, 'fee',
        -(gas_price_gwei::DECIMAL(38, 9) * gas_used_int * 0.000000001)
    FROM wallet_txs
)
SELECT
    address,
    block_time::DATE AS flow_date,
    sum(if(kind = 'bridged', amount, 0)) AS bridged_in_eth,
    sum(if(kind = 'received', amount, 0)) AS received_eth,
    sum(if(kind = 'sent', -amount, 0)) AS sent_eth,
    sum(if(kind = 'fee', -amount, 0)) AS gas_fee_eth,
    sum(sum(amount)) OVER (PARTITION BY address ORDER BY flow_date) AS balance_eth
FROM flows
WHERE address IS NOT NULL AND amount <> 0
GROUP BY address, flow_date
