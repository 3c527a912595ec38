-- The raw logs of the bridge's deposit event.
SELECT *
FROM raw_logs
WHERE lower(address) = '0x28bac82937dc90dbc254d3f48b32013b7cab7e4c'
    AND replace(lower(topics), '"', '''')
        LIKE '[''0x52c57554c65abf90218432c6078117cf42f60da33ea3ae689938825c0467ab64''%'
