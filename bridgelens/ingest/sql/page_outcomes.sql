-- What came of every request.
WITH judged AS (
    SELECT *, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN NOT readable THEN 'unreadable'
        WHEN len(records) > 0 THEN 'delivered'
        WHEN len(records) = 0
            OR regexp_matches(message, 'No (records|transactions) found')
            OR regexp_matches(result_text, 'No (records|transactions) found') THEN 'empty'
        ELSE 'api_error' END AS outcome
    FROM ${page_answers}
)
SELECT
    page_kind, page_id, outcome,
    CASE WHEN outcome = 'delivered' THEN len(records) ELSE 0 END AS record_count,
    outcome = 'delivered' AND len(records) >= page_size AS page_full,
    CASE WHEN outcome = 'api_error' THEN coalesce(result_text, message) END AS error_text
FROM judged
