-- Adds the verdicts to a relation `counted` of (check_name, severity, violations).
SELECT *,
    violations = 0 AS passed,
    bool_and(violations = 0 OR severity = 'warning') OVER () AS suite_passed
FROM counted
