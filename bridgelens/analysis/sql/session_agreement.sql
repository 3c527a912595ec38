-- Bridgers by dominant session of deposits and of transactions.
WITH acting AS (
    SELECT user_address, arg_min(trading_session, (-n, precedence)) AS busiest, sum(n) AS sent
    FROM (
        SELECT from_address AS user_address, trading_session, precedence, count(*) AS n
        FROM wallet_txs JOIN ${session_hours} ON hour_utc = hour(block_time)
        GROUP BY ALL
    )
    GROUP BY user_address
)
SELECT
    * EXCLUDE (n),
    ((20000 * wallets + n) // (2 * n) / 100)::DECIMAL(5, 2) AS pct_of_bridge_session
FROM (
    SELECT
        dominant_session AS bridge_session,
        coalesce(busiest, 'none') AS activity_session,
        count(*) AS wallets,
        sum(total_eth_volume) AS bridged_eth,
        coalesce(sum(sent), 0)::BIGINT AS tx_count,
        sum(count(*)) OVER (PARTITION BY dominant_session) AS n
    FROM ${trading_sessions} LEFT JOIN acting USING (user_address)
    GROUP BY dominant_session, busiest
)
