-- The transaction table as it reads back from CSV, where empty text is null.
SELECT * REPLACE (
    nullif(tx_hash, '') AS tx_hash,
    nullif(from_address, '') AS from_address,
    nullif(to_address, '') AS to_address,
    nullif(method_id, '') AS method_id,
    nullif(function_name, '') AS function_name
)
FROM ${stored_transactions}
