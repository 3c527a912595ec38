-- The raw logs that decode, each with its `deposit`.
SELECT *, {
    tx_hash: nullif(tx_hash, ''),
    block_number: try_cast(numbers[4] AS BIGINT),
    unix_time: try_cast(numbers[5] AS BIGINT),
    block_time: try(to_timestamp(numbers[5]::BIGINT)),
    from_address: from_address,
    to_address: to_address,
    message_hash: message_hash,
    value_eth: value_eth,
    fee_eth: fee_eth,
    nonce: nonce,
    gas_price: try_cast(numbers[6] AS BIGINT),
    gas_used: try_cast(numbers[7] AS BIGINT),
    log_index: try_cast(numbers[8] AS INT),
    tx_index: try_cast(numbers[9] AS INT)
} AS deposit
FROM ${log_fields}
WHERE topics_readable AND payload_readable
    AND list_count(numbers[4:]) = 6
    AND list_max(numbers[4:]) <= 9223372036854775807
    AND list_max(numbers[8:]) <= 2147483647
    AND numbers[5] < 253402300800
