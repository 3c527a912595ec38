-- Every distinct decoded deposit with the constraints that it breaks, as "rule column".
SELECT *, list_filter([
    if(tx_hash IS NULL, 'not_null tx_hash', NULL),
    if(block_time IS NULL, 'not_null block_time', NULL),
    if(from_address IS NULL, 'not_null from_address', NULL),
    if(value_eth IS NULL, 'not_null value_eth', NULL),
    if(len(tx_hash) > 66, 'max_length tx_hash', NULL),
    if(len(message_hash) > 66, 'max_length message_hash', NULL),
    if(len(from_address) > 42, 'max_length from_address', NULL),
    if(len(to_address) > 42, 'max_length to_address', NULL),
    if(count(tx_hash) OVER (PARTITION BY tx_hash, log_index) > 1, 'primary_key *', NULL)
], lambda fault: fault IS NOT NULL) AS faults
FROM (SELECT DISTINCT * FROM ${decode_bridge_logs})
