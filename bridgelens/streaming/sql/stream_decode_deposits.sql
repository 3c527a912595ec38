-- The last delivered complete version of every deposit.
WITH raw_logs AS (WITH raw_logs AS ${ingest_log_pages} SELECT * FROM ${bridge_event_logs})
SELECT deposit.*, page_id
FROM ${decodable_logs}
WHERE deposit.tx_hash IS NOT NULL AND from_address IS NOT NULL AND value_eth IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY deposit.tx_hash, deposit.log_index ORDER BY page_id DESC, record_no DESC
)
