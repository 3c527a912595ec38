-- The records of all log pages with a successful body.
WITH listed AS (
    SELECT page_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS r
    FROM ${page_answers}
    WHERE page_kind = 'logs'
)
SELECT
    page_id,
    record_no::INT AS record_no,
    r ->> 'transactionHash' AS tx_hash,
    r ->> 'logIndex' AS log_index,
    r ->> 'address' AS address,
    replace(replace(r ->> 'topics', '","', '", "'), '"', '''') AS topics,
    r ->> 'data' AS payload,
    r ->> 'blockNumber' AS block_number,
    r ->> 'blockHash' AS block_hash,
    r ->> 'timeStamp' AS time_stamp,
    r ->> 'gasPrice' AS gas_price,
    r ->> 'gasUsed' AS gas_used,
    r ->> 'transactionIndex' AS tx_index
FROM listed
