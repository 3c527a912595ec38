-- The decoded deposits that keep every constraint.
SELECT * EXCLUDE (faults) FROM ${deposit_faults} WHERE faults = []
