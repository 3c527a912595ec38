-- Every non-empty data line of the delivered files, typed, and whether it is well formed.
WITH files AS (SELECT file_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM tx_exports),
numbered AS (
    SELECT
        file_id, string_split(lines[1], ',') AS header,
        generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
),
split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields
    FROM numbered
    WHERE line_no > 1 AND line <> ''
),
named AS (
    SELECT *, map(header, list_resize(list_transform(fields, lambda t: nullif(
        CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"') ELSE t END, ''
    )), len(header))) AS f
    FROM split
)
SELECT
    file_id,
    line_no,
    try_cast(regexp_extract(f['datetime'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMPTZ)
        AS block_time,
    try_cast(regexp_extract(f['block_number'], '^[+-]?\d+$') AS BIGINT) AS block_number,
    f['hash'] AS tx_hash,
    f['from'] AS from_address,
    f['to'] AS to_address,
    try_cast(regexp_extract(f['value_eth'], '^[-+.eE\d]+$') AS DECIMAL(38, 18)) AS value_eth,
    try_cast(regexp_extract(f['gas_price_gwei'], '^[-+.eE\d]+$') AS DECIMAL(20, 9))
        AS gas_price_gwei,
    try_cast(regexp_extract(f['gas_used_int'], '^[+-]?\d+$') AS BIGINT) AS gas_used_int,
    try_cast(regexp_extract(f['nonce_int'], '^[+-]?\d+$') AS INT) AS nonce_int,
    try_cast(regexp_extract(lower(f['is_error']), '^(true|false)$') AS BOOLEAN) AS is_error,
    try_cast(regexp_extract(lower(f['tx_status']), '^(true|false)$') AS BOOLEAN) AS tx_status,
    f['methodId'] AS method_id,
    f['functionName'] AS function_name,
    array_to_string(fields, ',') = line
        AND len(fields) = len(header)
        AND (f['datetime'] IS NULL) = (block_time IS NULL)
        AND (f['block_number'] IS NULL) = (block_number IS NULL)
        AND (f['value_eth'] IS NULL) = (value_eth IS NULL)
        AND (f['gas_price_gwei'] IS NULL) = (gas_price_gwei IS NULL)
        AND (f['gas_used_int'] IS NULL) = (gas_used_int IS NULL)
        AND (f['nonce_int'] IS NULL) = (nonce_int IS NULL)
        AND (f['is_error'] IS NULL) = (is_error IS NULL)
        AND (f['tx_status'] IS NULL) = (tx_status IS NULL) AS well_formed
FROM named
