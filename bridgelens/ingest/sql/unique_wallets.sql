-- Everyone who has bridged since the start date.
SELECT DISTINCT from_address AS wallet
FROM bridge_deposits
WHERE block_time >= '2025-01-27' AND from_address IS NOT NULL
