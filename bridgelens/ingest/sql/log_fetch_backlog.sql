-- The stretches of the window's blocks between the requests that were followed to their end.
WITH RECURSIVE good AS (
    SELECT from_block, to_block, page_no, coalesce(len(records), 0) < page_size AS is_last
    FROM ${page_answers}
    JOIN (SELECT page_id, from_block, to_block FROM log_pages) USING (page_id)
    WHERE page_kind = 'logs' AND (records IS NOT NULL OR http_status = 200 AND (
        contains(message, 'No records found') OR contains(result_text, 'No records found')
    ))
    QUALIFY page_id = max(page_id) OVER (PARTITION BY from_block, to_block, page_no)
),
walk AS (
    SELECT * FROM good WHERE page_no = 1
    UNION ALL
    SELECT good.* FROM good JOIN walk USING (from_block, to_block)
    WHERE good.page_no = walk.page_no + 1
),
covered (low, high) AS (
    SELECT from_block, to_block FROM walk WHERE is_last AND from_block <= to_block
    UNION ALL VALUES (-1, 21249599), (23877601, 9000000000000000000)
)
SELECT
    max(high) OVER (ORDER BY low ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1
        AS from_block,
    low - 1 AS to_block,
    low - from_block AS block_count
FROM covered
QUALIFY block_count > 0
