-- Rows lost in processing.
SELECT * EXCLUDE (family) FROM ${check_families} WHERE family = 'row_count'
