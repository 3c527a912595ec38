-- The report on the clean transactions.
WITH counted AS ${transaction_violations}
SELECT * FROM ${check_verdicts}
