-- The trading session of every UTC hour, and the order in which sessions win ties.
SELECT trading_session, precedence, unnest(range(first_hour, last_hour + 1))::INT AS hour_utc
FROM (VALUES
    ('asian', 0, 7, 3), ('european', 8, 15, 2), ('american', 16, 21, 1), ('off_hours', 22, 23, 4)
) AS sessions (trading_session, first_hour, last_hour, precedence)
