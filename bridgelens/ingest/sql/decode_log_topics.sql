-- What each raw log's topics say.
SELECT tx_hash, log_index, from_address, to_address, message_hash, topics_readable
FROM ${log_fields}
