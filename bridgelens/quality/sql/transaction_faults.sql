-- Every clean transaction with the constraints that it breaks, as "rule column".
SELECT *, list_filter([
    if(tx_hash IS NULL, 'not_null tx_hash', NULL),
    if(block_time IS NULL, 'not_null block_time', NULL),
    if(from_address IS NULL, 'not_null from_address', NULL),
    if(len(tx_hash) > 66, 'max_length tx_hash', NULL),
    if(len(from_address) > 42, 'max_length from_address', NULL),
    if(len(to_address) > 42, 'max_length to_address', NULL),
    if(len(method_id) > 10, 'max_length method_id', NULL)
], lambda fault: fault IS NOT NULL) AS faults
FROM ${normalize_transactions}
