-- Each bridger's tiers as periods.
WITH totals AS (
    SELECT DISTINCT
        user_address, block_time,
        sum(value_eth) OVER (PARTITION BY user_address ORDER BY block_time) AS total
    FROM ${window_deposits}
),
changes AS (
    FROM totals JOIN ${volume_tiers} ON total > above AND total <= up_to
    QUALIFY user_tier
        IS DISTINCT FROM lag(user_tier) OVER (PARTITION BY user_address ORDER BY block_time)
)
SELECT
    user_address,
    block_time AS valid_from,
    lead(block_time) OVER (PARTITION BY user_address ORDER BY block_time) AS valid_to,
    user_tier,
    total AS total_at_entry,
    valid_to IS NULL AS is_current
FROM changes
