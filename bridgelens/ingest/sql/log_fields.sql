-- Every raw log with its topics as a list and its hex numbers read digit by digit.
-- `texts` and `numbers` hold: fee, value, nonce, block, time, gas price, gas, log and tx index.
WITH cut AS (
    SELECT *,
        try_cast(try_cast(replace(coalesce(nullif(topics, ''), '[]'), '''', '"') AS JSON)
            AS VARCHAR[]) AS topic_list,
        [
            CASE WHEN len(payload) >= 130 THEN payload[:66] END,
            CASE WHEN len(payload) >= 130 THEN payload[:2] || payload[67:130] END,
            CASE WHEN len(payload) >= 194 THEN payload[:2] || payload[131:194] END
        ] || list_transform(
            [block_number, time_stamp, gas_price, gas_used, log_index, tx_index],
            lambda t: coalesce(nullif(t, ''), '0x')
        ) AS texts
    FROM raw_logs
),
parsed AS (
    SELECT *, list_transform(texts, lambda t: CASE
        WHEN regexp_full_match(lower(t), '0x[0-9a-f]*') THEN try(list_reduce(
            list_transform(string_split('0' || t[3:], ''), lambda d: ('0x' || d)::INT::HUGEINT),
            lambda total, digit: total * 16 + digit
        )::DECIMAL(38, 0)::HUGEINT) END) AS numbers
    FROM cut
)
SELECT *,
    '0x' || lower(right(nullif(topic_list[2], ''), 40)) AS from_address,
    '0x' || lower(right(nullif(topic_list[3], ''), 40)) AS to_address,
    nullif(topic_list[4], '') AS message_hash,
    topic_list IS NOT NULL AS topics_readable,
    numbers[1]::DECIMAL(38, 0) * 0.000000000000000001 AS fee_eth,
    numbers[2]::DECIMAL(38, 0) * 0.000000000000000001 AS value_eth,
    try_cast(numbers[3] AS BIGINT) AS nonce,
    (texts[2] IS NULL OR fee_eth IS NOT NULL AND value_eth IS NOT NULL)
        AND (texts[3] IS NULL OR nonce IS NOT NULL) AS payload_readable
FROM parsed
