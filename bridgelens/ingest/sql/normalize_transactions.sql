-- The first row of every hash, typed, unless it is rejected.
SELECT * EXCLUDE (row_no)
FROM ${coerce_tx_fields}
WHERE row_no IN (SELECT row_no FROM ${dedup_transactions})
