-- The forms of the raw transactions' numbers.
WITH cells AS (
    SELECT row_no, column_name, cell, lower(regexp_replace(cell, '^\s+|\s+$', '', 'g')) AS t
    FROM raw_txs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        block_number, time_stamp, value_wei, gas_price, gas_used, nonce, is_error, receipt_status
    ))
)
SELECT
    column_name,
    CASE
        WHEN t IS NULL THEN 'missing'
        WHEN t = '' THEN 'blank'
        WHEN regexp_full_match(t, '0x[0-9a-f]*') THEN 'hex'
        WHEN regexp_full_match(t, '[+-]?\d+') THEN 'integer'
        WHEN regexp_full_match(t, '[+-]?(\d+\.\d*|\.\d+)') THEN 'fraction'
        WHEN regexp_full_match(t, '[+-]?(\d+|\d+\.\d*|\.\d+)e[+-]?\d+') THEN 'scientific'
        ELSE 'junk' END AS value_form,
    count(*) AS row_count,
    min(row_no) AS first_row_no,
    arg_min_null(cell, row_no) AS example
FROM cells
GROUP BY ALL
