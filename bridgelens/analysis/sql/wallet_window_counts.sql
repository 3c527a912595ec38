-- Deposits and wallets overall and in the first and last 360 days.
SELECT
    min(block_time) AS data_start,
    max(block_time) AS data_end,
    count(*) AS total_rows,
    count(DISTINCT from_address) AS total_wallets,
    coalesce(sum(value_eth), 0) AS total_eth,
    count(*) FILTER (early) AS first_rows,
    count(DISTINCT from_address) FILTER (early) AS first_wallets,
    count(*) FILTER (late) AS last_rows,
    count(DISTINCT from_address) FILTER (late) AS last_wallets
FROM (
    SELECT *,
        block_time <= min(block_time) OVER () + INTERVAL 360 DAY AS early,
        block_time >= max(block_time) OVER () - INTERVAL 360 DAY AS late
    FROM bridge_deposits
)
