-- The retention matrix of the landed pages. Each stage's rows stand in for the table that the
-- next stage reads.
WITH raw_logs AS MATERIALIZED ${extract_bridge_logs},
raw_txs AS MATERIALIZED (
    WITH bridge_deposits AS ${decode_bridge_logs}
    SELECT row_number() OVER (ORDER BY page_id, record_no) AS row_no, *
    FROM ${extract_wallet_transactions}
),
bridge_deposits AS MATERIALIZED ${loaded_deposits},
wallet_txs AS MATERIALIZED ${loaded_transactions}
SELECT * FROM ${cohort_retention}
