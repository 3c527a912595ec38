-- Activity per month by the tier that the sender's deposits up to each transaction gave it.
WITH standings AS (
    SELECT *, (
        SELECT sum(deposits.value_eth) FROM ${window_deposits} AS deposits
        WHERE deposits.user_address = sent.user_address AND deposits.block_time <= sent.block_time
    ) AS bridged
    FROM ${sent_transactions} AS sent
)
SELECT
    activity_month,
    coalesce(user_tier, 'Unknown') AS user_tier,
    count(DISTINCT user_address) AS wallets,
    count(*) AS tx_count,
    coalesce(sum(value_eth), 0) AS transacted_eth
FROM standings LEFT JOIN ${volume_tiers} ON bridged > above AND bridged <= up_to
GROUP BY ALL
