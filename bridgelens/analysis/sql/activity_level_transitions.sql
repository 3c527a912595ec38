-- Moves between activity levels.
SELECT * EXCLUDE (n), ((20000 * wallets + n) // (2 * n) / 100)::DECIMAL(5, 2) AS pct_of_from_level
FROM (
    SELECT
        activity_month, from_level, to_level, count(*) AS wallets,
        sum(count(*)) OVER (PARTITION BY activity_month, from_level) AS n
    FROM ${wallet_calendar}
    WHERE from_level IS NOT NULL AND (from_level <> 'Inactive' OR to_level <> 'Inactive')
    GROUP BY activity_month, from_level, to_level
)
