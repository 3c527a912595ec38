-- The transaction table after merging the raw extract.
WITH stored AS ${stored_transactions},
fetched AS ${loaded_transactions}
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN fetched USING (tx_hash)
UNION ALL SELECT *, 'inserted' FROM fetched ANTI JOIN stored USING (tx_hash)
UNION ALL SELECT *, 'unchanged' FROM (FROM fetched INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM fetched EXCEPT FROM stored) SEMI JOIN stored USING (tx_hash)
