-- Every landed page with the parts of its body, if that is a JSON object.
WITH pages AS (
    SELECT 'logs' AS page_kind, * FROM log_pages
    UNION ALL BY NAME
    SELECT 'transactions' AS page_kind, * FROM tx_pages
),
parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM pages)
SELECT
    page_kind, page_id, wallet, page_no, page_size, http_status,
    coalesce(json_type(doc) = 'OBJECT', false) AS readable,
    doc ->> '$.message' AS message,
    CASE WHEN json_type(doc, '$.result') = 'VARCHAR' THEN doc ->> '$.result' END AS result_text,
    CASE WHEN (doc ->> '$.status') = '1' AND json_type(doc, '$.result') = 'ARRAY'
        THEN json_extract(doc, '$.result[*]') END AS records
FROM parsed
