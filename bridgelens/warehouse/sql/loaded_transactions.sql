-- The clean transactions that keep every constraint.
SELECT * EXCLUDE (faults) FROM ${transaction_faults} WHERE faults = []
