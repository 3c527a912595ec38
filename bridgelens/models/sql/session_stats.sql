-- Each bridger's deposits and ETH per session.
WITH wallets AS (
    SELECT
        user_address, sum(n)::BIGINT AS total_tx_count, sum(eth) AS total_eth_volume,
        map(list(trading_session), list(n)) AS counts,
        map(list(trading_session), list(eth)) AS volumes
    FROM (
        SELECT user_address, trading_session, count(*) AS n, sum(value_eth) AS eth
        FROM ${tag_sessions}
        GROUP BY ALL
    )
    GROUP BY user_address
)
SELECT
    user_address,
    coalesce(counts['asian'], 0) AS asian_tx_count,
    coalesce(counts['european'], 0) AS european_tx_count,
    coalesce(counts['american'], 0) AS american_tx_count,
    coalesce(counts['off_hours'], 0) AS off_hours_tx_count,
    total_tx_count,
    coalesce(volumes['asian'], 0) AS asian_eth_volume,
    coalesce(volumes['european'], 0) AS european_eth_volume,
    coalesce(volumes['american'], 0) AS american_eth_volume,
    coalesce(volumes['off_hours'], 0) AS off_hours_eth_volume,
    total_eth_volume
FROM wallets
