-- Raw transaction rows in the table's types; `n` holds their numbers, null where too large.
WITH stripped AS (
    SELECT *, list_transform(
        [block_number, value_wei, gas_price, gas_used, nonce, is_error, receipt_status, time_stamp],
        lambda t: lower(regexp_replace(t, '^\s+|\s+$', '', 'g'))
    ) AS texts
    FROM raw_txs
),
split AS (
    SELECT *, list_transform(texts, lambda t: regexp_extract(
        t, '^([+-]?)(\d*)\.?(\d*)(?:e([+-]?\d+))?$', ['sign', 'whole', 'part', 'power']
    )) AS parts
    FROM stripped
),
parsed AS (
    SELECT *, list_transform(parts, lambda p, i: try(CASE
        WHEN regexp_full_match(texts[i], '0x[0-9a-f]*') THEN list_reduce(
            list_transform(
                string_split('0' || texts[i][3:], ''), lambda d: ('0x' || d)::INT::HUGEINT
            ),
            lambda total, digit: total * 16 + digit
        )
        WHEN p.whole || p.part <> '' THEN (p.sign || '0' || rpad(
            p.whole || p.part,
            least(greatest(len(p.whole) + coalesce(try_cast(p.power AS DOUBLE), 0), 0), 999)::INT,
            '0'
        ))::HUGEINT
        ELSE 0 END::DECIMAL(38, 0))) AS n
    FROM split
),
typed AS (
    SELECT
        row_no,
        CASE WHEN regexp_full_match(texts[8], '\d+') AND try_cast(texts[8] AS DOUBLE) < 253402300800
            THEN to_timestamp(texts[8]::BIGINT) END AS block_time,
        try_cast(n[1] AS BIGINT) AS block_number,
        nullif(tx_hash, '') AS tx_hash,
        lower(nullif(from_address, '')) AS from_address,
        lower(nullif(to_address, '')) AS to_address,
        n[2] * 0.000000000000000001 AS value_eth,
        try_cast(n[3] * 0.000000001 AS DECIMAL(20, 9)) AS gas_price_gwei,
        try_cast(n[4] AS BIGINT) AS gas_used_int,
        try_cast(n[5] AS INT) AS nonce_int,
        n[6] IS DISTINCT FROM 0 AS is_error,
        n[7] IS DISTINCT FROM 0 AS tx_status,
        nullif(method_id, '') AS method_id,
        nullif(function_name, '') AS function_name
    FROM parsed
)
SELECT *
FROM typed
WHERE block_number IS NOT NULL AND value_eth IS NOT NULL AND gas_price_gwei IS NOT NULL
    AND gas_used_int IS NOT NULL AND nonce_int IS NOT NULL
