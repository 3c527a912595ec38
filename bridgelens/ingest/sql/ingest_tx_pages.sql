-- The records of all delivered wallet pages.
WITH listed AS (
    SELECT page_id, wallet, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS r
    FROM ${page_answers}
    WHERE page_kind = 'transactions' AND http_status = 200
)
SELECT
    page_id,
    record_no::INT AS record_no,
    wallet,
    r ->> 'hash' AS tx_hash,
    r ->> 'blockNumber' AS block_number,
    r ->> 'timeStamp' AS time_stamp,
    r ->> 'from' AS from_address,
    r ->> 'to' AS to_address,
    r ->> 'value' AS value_wei,
    r ->> 'gasPrice' AS gas_price,
    r ->> 'gasUsed' AS gas_used,
    r ->> 'nonce' AS nonce,
    r ->> 'isError' AS is_error,
    r ->> 'txreceipt_status' AS receipt_status,
    r ->> 'methodId' AS method_id,
    r ->> 'functionName' AS function_name,
    r ->> 'input' AS call_data
FROM listed
