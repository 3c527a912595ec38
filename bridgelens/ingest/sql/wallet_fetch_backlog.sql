-- Walk each tracked wallet's pages until one is short or missing.
WITH RECURSIVE good AS (
    SELECT wallet, page_no, page_size, coalesce(len(records), 0) AS records
    FROM ${page_answers}
    WHERE page_kind = 'transactions' AND http_status = 200 AND (
        records IS NOT NULL
        OR contains(message, 'No transactions found')
        OR contains(result_text, 'No transactions found')
    )
    QUALIFY page_id = max(page_id) OVER (PARTITION BY wallet, page_no)
),
walk AS (
    SELECT wallet, 1 AS page_no, 0::BIGINT AS held, false AS ended FROM ${unique_wallets}
    UNION ALL
    SELECT wallet, page_no + 1, held + records, records < page_size
    FROM walk JOIN good USING (wallet, page_no)
    WHERE NOT ended
)
SELECT
    wallet,
    CASE WHEN ended THEN 'complete' WHEN wallet IN (SELECT wallet FROM tx_pages) THEN 'unfinished'
        ELSE 'not_started' END AS fetch_state,
    CASE WHEN NOT ended THEN page_no END AS next_page,
    held AS records_held
FROM walk
QUALIFY page_no = max(page_no) OVER (PARTITION BY wallet)
