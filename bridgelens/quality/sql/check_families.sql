-- The checks on both extracts, with one verdict per table and family of checks.
SELECT *,
    violations = 0 AS passed,
    bool_and(violations = 0 OR severity = 'warning') OVER (PARTITION BY table_name, family)
        AS suite_passed
FROM (
    SELECT *, CASE
        WHEN check_name LIKE 'null%' THEN 'nulls'
        WHEN check_name LIKE 'negative%' OR check_name = 'block_range' THEN 'ranges'
        ELSE check_name END AS family
    FROM (
        SELECT 'deposits' AS table_name, * FROM ${log_violations}
        UNION ALL
        SELECT 'transactions', * FROM ${transaction_violations}
    )
)
