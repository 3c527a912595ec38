-- The dated lines of the product calendar.
SELECT
    line_no,
    trim(split_part(line_text, ',', 1), ' ') AS event_month,
    nullif(trim(split_part(line_text, ',', 2), ' '), '') AS feature,
    nullif(trim(regexp_extract(line_text, '(?s)^[^,]*,[^,]*,(.*)', 1), ' '), '') AS description
FROM milestone_lines
WHERE regexp_full_match(event_month, '\d{4}-(0[1-9]|1[0-2])')
