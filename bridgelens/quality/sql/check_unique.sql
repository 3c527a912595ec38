-- How many values of each key of the warehouse occur more than once.
WITH repeats AS (
    SELECT 'message_hash' AS check_name FROM bridge_deposits
    GROUP BY message_hash HAVING count(message_hash) > 1
    UNION ALL
    SELECT 'deposit_key' FROM bridge_deposits GROUP BY tx_hash, log_index HAVING count(*) > 1
    UNION ALL
    SELECT 'transaction_key' FROM wallet_txs GROUP BY tx_hash HAVING count(*) > 1
)
SELECT check_name, 'error' AS severity, count(repeats.check_name) AS violations,
    violations = 0 AS passed, bool_and(violations = 0) OVER () AS suite_passed
FROM (VALUES ('message_hash'), ('deposit_key'), ('transaction_key')) AS checks (check_name)
LEFT JOIN repeats USING (check_name)
GROUP BY checks.check_name
