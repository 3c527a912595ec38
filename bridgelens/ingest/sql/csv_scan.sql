-- The well-formed data lines of the delivered files.
SELECT * EXCLUDE (well_formed) FROM ${export_lines} WHERE well_formed
