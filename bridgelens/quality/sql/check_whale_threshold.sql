-- Whales at or below the threshold.
WITH counted AS (
    SELECT 'whale_threshold' AS check_name, 'error' AS severity, count(*) AS violations
    FROM ${bridgers}
    WHERE user_segment = 'Whale' AND total_bridged_eth <= 10
)
SELECT * FROM ${check_verdicts}
