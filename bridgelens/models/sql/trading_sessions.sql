-- The session statistics with the dominant session and each session's share.
WITH dominant AS (
    SELECT DISTINCT ON (user_address) user_address, trading_session AS dominant_session
    FROM ${tag_sessions} NATURAL JOIN ${session_hours}
    GROUP BY user_address, trading_session, precedence
    ORDER BY count(*) DESC, precedence
),
shared AS (
    SELECT *, list_transform(
        [asian_tx_count, european_tx_count, american_tx_count, off_hours_tx_count],
        lambda n: ((20000 * n + total_tx_count) // (2 * total_tx_count) / 100)::DECIMAL(5, 2)
    ) AS shares
    FROM ${session_stats} JOIN dominant USING (user_address)
)
SELECT
    * EXCLUDE (shares),
    shares[1] AS asian_tx_pct, shares[2] AS european_tx_pct,
    shares[3] AS american_tx_pct, shares[4] AS off_hours_tx_pct
FROM shared
