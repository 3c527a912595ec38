-- Bridgers per cohort and segment.
SELECT cohort_month, user_segment, count(*) AS cohort_size FROM ${bridgers} GROUP BY ALL
