-- The outcome of offering every delivered file to the transaction table.
WITH lines AS ${export_lines},
judged AS (
    SELECT
        file_id,
        NOT well_formed OR tx_hash IS NULL OR block_time IS NULL OR block_number IS NULL
            OR from_address IS NULL OR len(tx_hash) > 66 OR len(from_address) > 42
            OR len(to_address) > 42 OR len(method_id) > 10 AS invalid,
        tx_hash IN (SELECT tx_hash FROM wallet_txs) OR EXISTS (
            SELECT 1 FROM lines AS other
            WHERE other.well_formed AND other.tx_hash = line.tx_hash
                AND (other.file_id, other.line_no) < (line.file_id, line.line_no)
        ) AS collides
    FROM lines AS line
),
files AS (
    SELECT tx_exports.file_id, count(judged.file_id) AS data_lines, CASE
        WHEN count(judged.file_id) = 0 THEN 'empty'
        WHEN bool_or(invalid) THEN 'invalid'
        WHEN bool_or(collides) THEN 'key_collision'
        ELSE 'appended' END AS outcome
    FROM tx_exports LEFT JOIN judged USING (file_id)
    GROUP BY tx_exports.file_id
),
appended AS (SELECT *, if(outcome = 'appended', data_lines, 0) AS rows_appended FROM files)
SELECT *, ((SELECT count(*) FROM wallet_txs) + sum(rows_appended) OVER ())::BIGINT AS table_rows
FROM appended
