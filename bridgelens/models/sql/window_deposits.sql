-- The deposits inside the analysis window.
SELECT *, from_address AS user_address
FROM bridge_deposits
WHERE block_time BETWEEN '2025-01-27' AND '2026-01-27'
