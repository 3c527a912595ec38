-- The first delivered copy of every transaction hash.
SELECT tx_hash, * EXCLUDE (tx_hash, call_data)
FROM ${ingest_tx_pages}
WHERE tx_hash <> ''
QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY page_id, record_no) = 1
