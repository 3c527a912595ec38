-- The hundred most used functions without a rule.
WITH stems AS (
    SELECT
        lower(trim(split_part(function_name, '(', 1), ' ')) AS function_stem,
        count(*) AS tx_count,
        count(DISTINCT from_address) AS wallets,
        count(DISTINCT to_address) AS contracts,
        sum(count(*)) OVER () AS n
    FROM ${bucketed_transactions}
    WHERE activity_bucket = 'Unclassified'
    GROUP BY function_stem
)
SELECT
    (row_number() OVER by_use)::INT AS stem_rank, function_stem, tx_count, wallets, contracts,
    ((20000 * sum(tx_count) OVER by_use + n) // (2 * n) / 100)::DECIMAL(5, 2) AS cumulative_pct
FROM stems
WINDOW by_use AS (ORDER BY tx_count DESC, function_stem)
QUALIFY stem_rank <= 100
