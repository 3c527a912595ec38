WITH codes AS (
    SELECT vec_id, [place FOR place IN range(1, len(embedding) + 1)
                    IF embedding[place] > 0 AND NOT isnan(embedding[place])] AS bits
    FROM embeddings
    WHERE embedding IS NOT NULL
),
distances AS (
    SELECT asked.vec_id AS query_id, other.vec_id AS neighbour_id,
           len(asked.bits) + len(other.bits) - 2 * len(list_intersect(asked.bits, other.bits)) AS distance
    FROM codes AS asked, codes AS other
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id))::INTEGER AS rank,
       neighbour_id,
       distance::INTEGER AS distance
FROM distances
QUALIFY rank <= 10
