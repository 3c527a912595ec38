-- The ten most used contracts of each month and segment.
SELECT
    activity_month,
    user_segment,
    (row_number() OVER (
        PARTITION BY activity_month, user_segment ORDER BY wallets DESC, call_count DESC, to_address
    ))::INT AS contract_rank,
    to_address AS contract_address,
    wallets,
    call_count
FROM (
    SELECT
        activity_month, coalesce(user_segment, 'Unknown') AS user_segment, to_address,
        count(DISTINCT user_address) AS wallets, count(*) AS call_count
    FROM ${sent_transactions} LEFT JOIN ${bridgers} USING (user_address)
    WHERE to_address IS NOT NULL AND method_id <> '0x'
    GROUP BY ALL
)
QUALIFY contract_rank <= 10
