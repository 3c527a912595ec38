-- Nulls in essential columns.
SELECT * EXCLUDE (family) FROM ${check_families} WHERE family = 'nulls'
