-- Weighted PageRank after twenty iterations.
WITH RECURSIVE edges AS (
    SELECT
        from_address AS src, to_address AS dst,
        count(*) / sum(count(*)) OVER (PARTITION BY from_address) AS share
    FROM wallet_txs
    WHERE to_address <> from_address
    GROUP BY from_address, to_address
),
nodes AS (
    SELECT address, count(*) OVER () AS n, address NOT IN (SELECT src FROM edges) AS is_sink
    FROM (SELECT src AS address FROM edges UNION SELECT dst FROM edges)
),
ranks AS (
    SELECT 0 AS step, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT
        step + 1, address, n, is_sink,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(is_sink, score, 0)) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT dst, sum(score * share) AS received
        FROM ranks JOIN edges ON src = address
        GROUP BY dst
    ) ON dst = address
    WHERE step < 20
)
SELECT address, score, (SELECT count(*) FROM edges WHERE dst = address) AS senders
FROM ranks
WHERE step = 20
