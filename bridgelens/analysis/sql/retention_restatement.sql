-- Retention up to 2025-11-01 as known then and as known now.
WITH events AS (
    SELECT *, unnest(if(loaded_at < '2025-11-01', [true, false], [false])) AS reported
    FROM (
        SELECT true AS is_deposit, * FROM bridge_deposits WHERE block_time >= '2025-01-27'
        UNION ALL BY NAME
        SELECT false AS is_deposit, * FROM wallet_txs
    )
    WHERE block_time < '2025-11-01'
),
wallets AS (
    SELECT
        reported,
        date_trunc('month', min(block_time) FILTER (is_deposit))::DATE AS cohort,
        if(sum(value_eth) FILTER (is_deposit) > 10, 'Whale', 'Retail') AS user_segment,
        list(DISTINCT date_trunc('month', block_time)::DATE) FILTER (NOT is_deposit) AS months
    FROM events
    GROUP BY reported, from_address
    HAVING bool_or(is_deposit)
),
offsets AS (
    SELECT *, cohort IN months AND (cohort + to_months(n))::DATE IN months AS active
    FROM (SELECT *, unnest(range(13))::INT AS n FROM wallets)
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month, user_segment, n AS months_since_bridge,
    count(*) FILTER (reported) AS reported_size,
    count(*) FILTER (NOT reported) AS final_size,
    count(*) FILTER (reported AND active) AS reported_active,
    count(*) FILTER (NOT reported AND active) AS final_active,
    reported_size <> final_size OR reported_active <> final_active AS restated
FROM offsets
GROUP BY cohort, user_segment, n
HAVING bool_or(active)
