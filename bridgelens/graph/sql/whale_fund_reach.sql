-- A breadth-first search along payments from all whales at once.
WITH RECURSIVE reached (address, hops, nearest_whale) USING KEY (address) AS (
    SELECT user_address, 0, user_address FROM ${bridgers} WHERE user_segment = 'Whale'
    UNION ALL
    SELECT to_address, min(hops) + 1, min(nearest_whale)
    FROM reached JOIN ${payments} ON from_address = address
    WHERE to_address NOT IN (SELECT address FROM recurring.reached)
    GROUP BY to_address
)
SELECT * FROM reached
