-- The raw extract followed by the pages' records.
SELECT *, 'extract' AS batch FROM raw_txs
UNION ALL BY NAME
SELECT *, 'pages' AS batch FROM ${ingest_tx_pages}
