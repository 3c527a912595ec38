-- The report on the decoded logs.
WITH counted AS ${log_violations}
SELECT * FROM ${check_verdicts}
